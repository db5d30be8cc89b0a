"""Toxicity scores from a learned, weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters and accents to plain letters,
digits to the letters they stand for. The lexicon holds whole words and word beginnings
that are far more frequent in toxic than in clean labelled texts, weighted by their log
odds; phrases around them that mostly occur in clean texts are exceptions and weigh
nothing. Each word start counts once, by its longest match; repeats of a match count by
their logarithm. The summed weight, plain and per word of the text, gives the score through a logistic curve.

Learning uses at most ``max_labelled`` labelled rows. Null and empty texts get the score
of a text without matches, and so does everything when there are no toxic labels; rows
are scored one by one; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.llm.language import in_part
from clinicore.operators.lineage import checkpoint

#: Cyrillic and Greek letters and the Latin letters they look like.
LOOK_ALIKES = dict(zip("авеіјкмнорстухѕԁԛԝαβεικνορτυχ", "abeijkmhopctyxsdqwabeikvoptux", strict=True))
#: Digits and signs, and the letters they stand for. The letter l is folded to i, because 1 stands for both.
STAND_INS = dict(zip("013457@$l", "oieastasi", strict=True))
BEGINNINGS = range(4, 10)
#: A task passes its counts on when it holds so many terms.
FLUSH_TERMS = 500_000


class Folding(dict):
    """Maps a code point to its plain letter, to nothing (invisible marks) or to a space."""

    def __missing__(self, code: int) -> str | None:
        ch = unicodedata.normalize("NFKD", chr(code))[0].lower()
        ch = LOOK_ALIKES.get(ch, ch)
        ch = STAND_INS.get(ch, ch)
        kind = unicodedata.category(ch)
        self[code] = None if kind in ("Cf", "Mn") else ch if kind[0] == "L" else " "
        return self[code]


FOLDING = Folding()


def folded_words(text: str | None) -> list[str]:
    return text.translate(FOLDING).split() if text else []


def terms_of(text: str | None) -> set[str]:
    """Candidate lexicon terms: every whole word and its beginnings, marked by leading and trailing spaces."""
    words = set(folded_words(text))
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if n <= len(w)}


@dataclass
class Lexicon:
    """Weighted terms, exceptions (weight 0) and the logistic curve over a text's features."""

    weights: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (term, weight))
        if self.weights:
            found.make_automaton()
        return found if self.weights else None


def features(words: list[str], automaton) -> tuple[float, float]:
    """Summed weight of the matches, plain and per 100 words, both on a log scale."""
    if not words or automaton is None:
        return 0.0, 0.0
    found = Counter(match for _, match in automaton.iter_long(" " + "  ".join(words) + " "))
    total = sum(weight * (1 + math.log(n)) for (_, weight), n in found.items())
    return math.log1p(total), math.log1p(100 * total / len(words))


def phrases_of(automaton) -> Callable[[str | None], set[str]]:
    """The two-word phrases around each match of a text."""

    def phrases(text: str | None) -> set[str]:
        words = folded_words(text)
        hit = [automaton is not None and next(automaton.iter_long(f" {w} "), None) is not None for w in words] if features(words, automaton)[0] else []
        near = {i for i, h in enumerate(hit) if h} | {i - 1 for i, h in enumerate(hit) if h and i}
        return {f" {words[i]}  {words[i + 1]} " for i in near if i + 1 < len(words)}

    return phrases


def document_counts(rows: DataFrame, extract: Callable[[str | None], Iterable[str]]) -> DataFrame:
    """(term, toxic, clean): in how many texts of each label a term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def flush() -> pa.RecordBatch:
            terms = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))]
            for counter in seen.values():
                counter.clear()
            return pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[label].update(extract(text))
                if len(seen[0]) + len(seen[1]) > FLUSH_TERMS:
                    yield flush()
        yield flush()

    counted = rows.mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def log_odds(n_t: int, n_c: int) -> Column:
    """How much more frequent a counted term is in toxic than in clean texts."""
    return F.log((F.col("toxic") + 0.5) / (n_t + 1) / ((F.col("clean") + 0.5) / (n_c + 1)))


def evidence(n_t: int, n_c: int) -> Column:
    """Log-likelihood ratio that a counted term's rate differs between toxic and clean texts."""
    t, c = F.col("toxic"), F.col("clean")
    both = (t + c) / (n_t + n_c)

    def part(k: Column, n: int, p: Column) -> Column:
        return F.when(k > 0, k * F.log(p)).otherwise(0.0) + F.when(k < n, (n - k) * F.log(1 - p)).otherwise(0.0)

    return 2 * (part(t, n_t, t / n_t) + part(c, n_c, c / n_c) - part(t, n_t, both) - part(c, n_c, both))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the ridge keeps perfectly separated labels finite."""
    x, beta = np.column_stack((np.ones(len(x)), x)), np.zeros(x.shape[1] + 1)
    penalty = ridge * np.diag([0.01] + [1.0] * (len(beta) - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.clip(np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ beta), -3, 3)
    return tuple(map(float, beta))


def labelled_rows(docs: DataFrame, labels: DataFrame, parts: int, held_out: int, max_labelled: int) -> DataFrame:
    """(text, label) of at most ``max_labelled`` rows outside the held-out part, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_part(parts, held_out))
    known = known.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max("toxic").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    # Bounded by max_labelled, so every task may hold a copy and the texts stay where they are.
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select(docs["text"], "label")


def fit_lexicon(docs: DataFrame, labels: DataFrame, parts: int = 5, held_out: int = 0, max_labelled: int = 20_000) -> Lexicon:
    """Learn terms, exceptions and the score curve from the labelled rows outside the held-out part."""
    rows = checkpoint(labelled_rows(docs, labels, parts, held_out, max_labelled))
    size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n_t, n_c = size.get(1, 0), size.get(0, 0)
    if not n_t or not n_c:
        return Lexicon()
    odds = log_odds(n_t, n_c)
    counted = checkpoint(document_counts(rows, terms_of).where("toxic >= 3"))
    least = 2 * math.log(max(counted.count(), 2)) + 2
    telling = counted.where((odds > math.log(4)) & (evidence(n_t, n_c) > least))
    lexicon = Lexicon({r["term"]: r["weight"] for r in telling.select("term", odds.alias("weight")).collect()})
    phrases = document_counts(rows, phrases_of(lexicon_automaton(lexicon))).where((F.col("clean") >= 3) & (odds < 0))
    lexicon.weights |= {r["term"]: 0.0 for r in phrases.select("term").collect()}
    measured = [(r["strength"], r["density"], r["label"]) for r in measure(rows, lexicon, "label").collect()]
    data = np.array(measured, float)
    lexicon.curve = fit_curve(data[:, :2], data[:, 2])
    return lexicon


class lexicon_automaton:
    """The lexicon's automaton, built once in each Python process that uses it."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.weights, self.built = dict(lexicon.weights), None

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "built": None}

    def iter_long(self, text: str):
        if self.built is None:
            self.built = Lexicon(self.weights).automaton() or ()
        return self.built.iter_long(text) if self.built else iter(())


def measure(rows: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """The features of every text beside the columns to keep."""
    automaton = lexicon_automaton(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(folded_words(text), automaton) for text in batch["text"].to_pylist()]
            columns = [*(batch[c] for c in keep), *(pa.array([f[i] for f in found], pa.float64()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "strength", "density"])

    kept = rows.select(*keep, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name in keep)
    return kept.mapInArrow(run, f"{schema}, strength double, density double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, parts: int = 5, held_out: int = 0) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), in_part(parts, held_out).alias("held_out"), "text")
    base, strength, density = lexicon.curve
    line = F.lit(base) + strength * F.col("strength") + density * F.col("density")
    scored = measure(rows, lexicon, "doc_id", "held_out").withColumn("score", 1 / (1 + F.exp(-line)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
