"""The conversations here are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clinicore.llm.chat import CONTROLS, compile_template, conversation_digests, escape, format_conversations, unescape

ROWS = [
    (1, 1, "assistant", "hello <|end|> there"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
    (2, 0, None, "<\\|turn|>"), (2, None, "assistant", "\U0001f600\n"), (3, 0, "system", ""), (3, 0, "system", ""),
]


def test_round_trip(spark):
    df = spark.createDataFrame([(*r, "extra") for r in ROWS], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(df)).collect()}
    for conv in (1, 2, 3):
        turns = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in ROWS if r[0] == conv)
        every = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha256(every.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert conversation_digests(format_conversations(df.limit(0))).count() == 0


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "a", "|turn|>"])).map("".join))
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_templates():
    render = compile_template("{% if 'a' == 'a' %}x{% else %}y{% endif %}{{ 'b' + 'c' }}{% for m in messages %}{% if not m.role %}-{% endif %}{% endfor %}")
    assert render([{"role": ""}, {"role": "u"}]) == ("xbc-", [])
    for bad in ("{{ messages.__class__() }}", "{{ open('x') }}", "{% for m in messages %}", "{% endif %}"):
        with pytest.raises(ValueError):
            compile_template(bad)
