"""Conversations as training texts, through a small compiled template language.

A template mixes text with ``{{ expression }}``, ``{% for x in expression %}``,
``{% if expression %}`` / ``{% else %}`` and ``{% generation %}``, each block closed by
``{% end... %}``. What stands inside a generation block is what a model learns to write.
Expressions know literals, names, fields of records (``m.role``), ``==``, ``!=``, ``+``,
``and``, ``or``, ``not`` and filters (``m.text | escape``); nothing else can be reached,
so a template cannot touch Python objects. It is parsed into a syntax tree, constant parts
are folded, and the rest becomes Python closures, compiled once per task.

Control strings inside roles and texts are escaped by a backslash after their first
character and can be read back exactly. Turns are ordered by turn, role and text (null
turns first); null roles and texts count as empty; repeated rows are turns of their own; an
empty table gives an empty result; columns other than the four named here are ignored.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|end|>{% endfor %}"
)

Emit = Callable[[dict, list, bool], None]


@lru_cache(maxsize=8)
def control_patterns(controls: tuple[str, ...]) -> tuple[re.Pattern, re.Pattern]:
    if any(c[0] in other[1:] for c in controls for other in controls):
        raise ValueError("a control string's first character may not occur later in any control string")
    plain, escaped = (re.compile("|".join(re.escape(c[0]) + slashes + re.escape(c[1:]) for c in controls)) for slashes in (r"\\*", r"\\+"))
    return plain, escaped


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    return control_patterns(controls)[0].sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    return control_patterns(controls)[1].sub(lambda m: m[0][0] + m[0][2:], text)


def expression(node: ast.AST, filters: dict[str, Callable]) -> tuple[bool, object]:
    """(True, value) for a constant, else (False, closure over the environment)."""
    match node:
        case ast.Constant(value=value):
            return True, value
        case ast.Name(id=name):
            return False, lambda env: env[name]
        case ast.Attribute(value=inner, attr=key):
            parts, build = [inner], lambda record: record[key]
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            parts, build = [left], filters[name]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, build = [left, right], lambda a, b: a + b
        case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
            parts, build = [left, right], lambda a, b: a == b
        case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
            parts, build = [left, right], lambda a, b: a != b
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            parts, build = [inner], lambda a: not a
        case ast.BoolOp(op=ast.And(), values=parts):
            build = lambda *values: all(values)
        case ast.BoolOp(op=ast.Or(), values=parts):
            build = lambda *values: any(values)
        case _:
            raise ValueError(f"a template may not use {ast.unparse(node)}")
    made = [expression(p, filters) for p in parts]
    if all(constant for constant, _ in made):
        return True, build(*(value for _, value in made))
    getters = [(lambda env, v=value: v) if constant else value for constant, value in made]
    return False, lambda env: build(*(get(env) for get in getters))


def parse(template: str) -> list:
    """The syntax tree: text, and (kind, argument, children, else-children) for each tag."""
    root: list = []
    open_blocks: list[tuple[str, list]] = [("", root)]
    for piece in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S):
        kind, _, argument = piece[2:-2].strip().partition(" ")
        inside = open_blocks[-1][1]
        if piece.startswith("{{"):
            inside.append(("value", piece[2:-2].strip(), [], []))
        elif not piece.startswith("{%"):
            inside.append(piece)
        elif kind in ("for", "if", "generation"):
            inside.append(node := (kind, argument.strip(), [], []))
            open_blocks.append((kind, node[2]))
        elif kind == "else" and open_blocks[-1][0] == "if":
            open_blocks[-1] = ("if", open_blocks[-2][1][-1][3])
        elif kind == f"end{open_blocks[-1][0]}" and len(open_blocks) > 1:
            open_blocks.pop()
        else:
            raise ValueError(f"unexpected {piece}")
    if len(open_blocks) > 1:
        raise ValueError(f"{open_blocks[-1][0]} is never closed")
    return root


def fold(nodes: list, filters: dict[str, Callable]) -> list:
    """Compute constant expressions and branches, and join neighbouring texts."""
    out: list = []
    for node in nodes:
        if isinstance(node, str):
            new = [node]
        else:
            kind, argument, children, other = node
            source = argument.partition(" in ")[2] if kind == "for" else argument
            constant, value = (False, None) if kind == "generation" else expression(ast.parse(source.strip(), mode="eval").body, filters)
            if constant and kind == "value":
                new = [str(value)]
            elif constant and kind == "if":
                new = fold(children if value else other, filters)
            else:
                getter = (lambda env, v=value: v) if constant else value
                new = [(kind, argument.partition(" in ")[0].strip(), getter, fold(children, filters), fold(other, filters))]
        for x in new:
            if isinstance(x, str) and out and isinstance(out[-1], str):
                out[-1] += x
            elif x != "":
                out.append(x)
    return out


def closure(nodes: list) -> Emit:
    """One function that appends (text, learned) pieces for the nodes."""
    steps: list[Emit] = []
    for node in nodes:
        if isinstance(node, str):
            steps.append(lambda env, out, learned, text=node: out.append((text, learned)))
            continue
        kind, name, get, children, other = node
        inner, alternative = closure(children), closure(other)
        if kind == "value":
            steps.append(lambda env, out, learned, get=get: out.append((str(get(env)), learned)))
        elif kind == "generation":
            steps.append(lambda env, out, learned, inner=inner: inner(env, out, True))
        elif kind == "if":
            steps.append(lambda env, out, learned, get=get, a=inner, b=alternative: (a if get(env) else b)(env, out, learned))
        else:
            steps.append(lambda env, out, learned, get=get, name=name, inner=inner: [inner(env | {name: x}, out, learned) for x in get(env)])

    def run(env: dict, out: list, learned: bool) -> None:
        for step in steps:
            step(env, out, learned)

    return run


def compile_template(template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted text and the spans (start, end) a model learns."""
    emit = closure(fold(parse(template), {"escape": lambda text: escape(text, controls)}))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        pieces: list[tuple[str, bool]] = []
        emit({"messages": messages}, pieces, False)
        spans, at = [], 0
        for text, learned in pieces:
            if learned:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in pieces), spans

    return render


def format_conversations(rows: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start, end in code points)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, controls)
        for batch in batches:
            made = [render(turns) for turns in batch["turns"].to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array([t for t, _ in made], pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>")


TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn, read back from a text made by the default template."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_learned(formatted: str, spans: list) -> str:
    """Everything under the loss mask, one span after the other, unescaped."""
    return "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, read back from formatted texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            out = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                turns, learned = read_turns(text), read_learned(text, spans)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), sha256(every.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            columns = [pa.array([o[i] for o in out], pa.string() if i in (1, 3) else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], NAMES)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
