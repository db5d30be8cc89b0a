"""Language-model scores from a Brown class-based bigram model.

Words fall into classes; a text's probability is the product, over its tokens, of the
class transition and the word's emission from its class, mixed with a little of the plain
word frequency. The model is built in three passes over the training texts:

1. the ``frequent`` most frequent words are found from the counts of all words;
2. their bigram counts (a matrix of bounded size) are clustered on the driver by exchange:
   each word moves to the class that raises the likelihood most, until none moves;
3. every other word votes, at each occurrence, for the class that fits between its
   neighbours' classes, and joins the class with most votes. The same pass counts class
   transitions.

The vocabulary grows with the corpus and never leaves the executors. To score, documents
are dealt into blocks; each block asks the vocabulary once for its distinct words.

Tokens are runs of non-white-space characters with ASCII letters in lower case, and one
end per text. Null texts are empty: a single end token. Rows without id are never held
out, repeated rows count as often as they occur, an empty table gives an empty result, and
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicore.llm.language import in_part
from clinicore.llm.shingles import word_hashes
from clinicore.operators.lineage import store

#: ASCII letters in lower case, ASCII white space to spaces, everything else as it is.
FOLD = bytes(0x20 if b in b" \t\n\x0b\f\r" else b for b in range(256)).lower()
END = np.uint64(0x9E3779B97F4A7C15)
PLAIN_SHARE = 0.05
CHUNK_TOKENS = 2_000_000


def tokens(text: bytes | None) -> np.ndarray:
    return np.append(word_hashes(text, FOLD), END)


def token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of a task's texts in a few long arrays; every text ends with its end token."""
    held, size = [np.array([END])], 1
    for batch in batches:
        for text in batch["text"].to_pylist():
            held.append(tokens(text))
            size += len(held[-1])
            if size > CHUNK_TOKENS:
                yield np.concatenate(held)
                held, size = [np.array([END])], 1
    if len(held) > 1:
        yield np.concatenate(held)


def counted(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)


def frequent_words(texts: DataFrame, size: int) -> np.ndarray:
    """The most frequent words over all texts, always with the end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in token_chunks(batches):
            yield counted(["word", "n"], *np.unique(chunk[1:].view(np.int64), return_counts=True))

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.col("n").desc(), "word").limit(size).collect()
    return np.unique(np.array([r["word"] for r in top] + [END.astype(np.int64)], np.int64).view(np.uint64))


def places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted array ``known``, or its length where it is missing."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def frequent_bigrams(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Bigram counts between frequent words; the last row and column stand for all other words."""
    side = len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * side, np.int64)
        for chunk in token_chunks(batches):
            at = places(chunk, frequent)
            total += np.bincount(at[:-1] * side + at[1:], minlength=side * side)
        pairs = np.flatnonzero(total)
        yield counted(["pair", "n"], pairs, total[pairs])

    found = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(side * side)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(side, side)


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 30) -> np.ndarray:
    """Class of each frequent word: exchange clustering of their bigram counts."""
    info = lambda x: x * np.log(np.maximum(x, 1))
    words = len(bigrams) - 1
    order = np.argsort(-bigrams.sum(axis=0)[:words], kind="stable")
    of = np.empty(words + 1, np.int64)
    of[order] = np.arange(words) % classes
    of[words] = classes  # all other words keep a class of their own here
    member = np.eye(classes + 1)[of]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for w in order:
            after, before, own = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w]
            old = of[w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            new_row, new_column = table + after, table + before[:, None]
            corner = np.diag(table)
            gain = (info(new_row) - info(table)).sum(axis=1) + (info(new_column) - info(table)).sum(axis=0)
            gain += info(corner + after + before + own) - info(np.diag(new_row)) - info(np.diag(new_column)) + info(corner)
            out, into = table.sum(axis=1), table.sum(axis=0)
            gain -= info(out + after.sum() + own) - info(out) + info(into + before.sum() + own) - info(into)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved |= new != old
            member[w, old], member[w, new], of[w] = 0, 1, new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
        if not moved:
            break
    return of[:words]


def neighbours(of: np.ndarray, missing: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest known class before and after each token; texts start and end with a known one."""
    index, known = np.arange(len(of)), of != missing
    before = np.maximum.accumulate(np.where(known, index, 0))
    after = np.minimum.accumulate(np.where(known, index, len(of) - 1)[::-1])[::-1]
    return of[np.concatenate(([0], before[:-1]))], of[np.concatenate((after[1:], [len(of) - 1]))]


def vocabulary_votes(texts: DataFrame, frequent: np.ndarray, of: np.ndarray, links: np.ndarray) -> DataFrame:
    """(kind, word, class, n): kind 0 counts words by the class they vote for, kind 1 class transitions."""
    classes = links.shape[0]
    # The best class between any two neighbours; one neighbour may be unknown.
    between = (links[:, :, None] + links[None, :, :]).argmax(axis=1)
    known_class = np.append(of, classes)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "word", "class", "n"]
        steps = np.zeros(classes * classes, np.int64)
        for chunk in token_chunks(batches):
            own = known_class[places(chunk, frequent)]
            chosen = np.where(own == classes, between[neighbours(own, classes)], own)
            steps += np.bincount(chosen[:-1] * classes + chosen[1:], minlength=classes * classes)
            order = np.lexsort((chosen[1:], chunk[1:]))
            word, cls = chunk[1:][order], chosen[1:][order]
            first = np.flatnonzero(np.concatenate(([True], (word[1:] != word[:-1]) | (cls[1:] != cls[:-1]))))
            yield counted(names, np.zeros(len(first)), word[first].view(np.int64), cls[first], np.diff(first, append=len(word)))
        yield counted(names, np.ones(len(steps)), np.arange(len(steps)), np.zeros(len(steps)), steps)

    votes = texts.mapInArrow(vote, "kind long, word long, class long, n long")
    return votes.groupBy("kind", "word", "class").agg(F.sum("n").alias("n"))


@dataclass
class ClassModel:
    """What every task needs to score: all of it bounded by the number of classes."""

    train_tokens: int
    train_words: int
    transitions: np.ndarray
    class_room: np.ndarray

    def scores(self, n: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities per token, plain and by classes; the first token is the end before the text."""
        classes = len(self.class_room)
        plain = (n + 1) / (self.train_tokens + self.train_words + 1)
        before, _ = neighbours(of, classes)
        unseen = self.transitions @ (1 / self.class_room)
        known = np.minimum(of, classes - 1)
        by_class = np.where(of == classes, unseen[before], self.transitions[before, known] * (n + 1) / self.class_room[known])
        return np.log10(plain[1:]), np.log10((1 - PLAIN_SHARE) * by_class + PLAIN_SHARE * plain)[1:]


def fit_class_model(texts: DataFrame, frequent: int = 1024, classes: int = 16) -> tuple[ClassModel, DataFrame]:
    """The model, and its vocabulary (word, n, class) as a stored table."""
    top = frequent_words(texts, frequent)
    bigrams = frequent_bigrams(texts, top)
    of = exchange_classes(bigrams, classes)
    member = np.eye(classes)[of]
    table = member.T @ bigrams[:-1, :-1] @ member + 0.1
    votes = store(vocabulary_votes(texts, top, of, np.log(table / table.sum(axis=1, keepdims=True))))
    # The largest vote wins; packing it with the class keeps the aggregate in place.
    packed = F.max(F.col("n") * classes + F.col("class"))
    words = votes.where("kind = 0").groupBy("word").agg(F.sum("n").alias("n"), (packed % classes).cast("int").alias("class"))
    vocabulary = store(words)
    sums = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    room = np.ones(classes)
    for r in sums:
        room[r["class"]] += r["n"] + r["words"]
    steps = np.full(classes * classes, 0.1)
    for r in votes.where("kind = 1").collect():
        steps[r["word"]] += r["n"]
    steps = steps.reshape(classes, classes)
    model = ClassModel(sum(r["n"] for r in sums), sum(r["words"] for r in sums), steps / steps.sum(axis=1, keepdims=True), room)
    return model, vocabulary


def score_texts(docs: DataFrame, model: ClassModel, vocabulary: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per document."""
    classes = len(model.class_room)

    def ask(table: pa.Table) -> pa.Table:
        words = np.unique(np.concatenate([tokens(t) for t in table["text"].to_pylist()]))
        return pa.table({"block": pa.array(np.full(len(words), table["block"][0].as_py(), np.int32)), "word": pa.array(words.view(np.int64))})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        word = answers["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        word = np.append(word[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        n = np.append(answers["n"].to_numpy()[order], [0, 0])
        of = np.append(answers["class"].to_numpy()[order], [classes, classes])
        end = of[places(np.array([END]), word)]
        out = []
        for text in table["text"].to_pylist():
            at = places(np.append(END, tokens(text)), word)
            # Without any training text even the end is unknown; class 0 stands in for it.
            own = of[at]
            own[[0, -1]] = np.minimum(end, classes - 1)
            plain, by_class = model.scores(n[at], own)
            out.append((len(plain), int((n[at[1:]] > 0).sum()), float(plain.sum()), float(by_class.sum())))
        columns = {name: pa.array([o[i] for o in out], kind) for i, (name, kind) in enumerate(SCORED)}
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], **columns})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    asked = dealt.groupBy("block").applyInArrow(ask, "block int, word long")
    answers = asked.join(vocabulary, "word").select("block", "word", "n", "class")
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


SCORED = (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))


def language_model_scores(docs: DataFrame, parts: int = 7, held_out: int = 2, **options) -> DataFrame:
    """Learn from the rows outside the held-out part of the ids and score every row."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), in_part(parts, held_out).alias("held_out"), "text")
    texts = rows.where(~F.col("held_out")).select(F.col("text").cast("binary").alias("text"))
    return score_texts(rows, *fit_class_model(texts, **options))
