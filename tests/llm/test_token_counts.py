from __future__ import annotations

import pytest

from clinicore.llm.token_counts import context_limits, default_rank_path, encoded_length, encoder, length_histogram, truncated_total
from tests.llm.conftest import documents


def test_totals_for_every_limit(spark):
    texts = [None, "", "one", "one two three", "é \U0001f600 <|endoftext|>", "word " * 3000, "word " * 3000, "x" * 5000]
    df = documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    with open(default_rank_path(), "rb") as f:
        encoding = encoder(f.read())
    lengths = sorted(len(encoding.encode_ordinary(t or "")) for t in texts)
    limits = context_limits(length_histogram(df, default_rank_path()))
    rows = sorted(limits.collect(), key=lambda r: r.n_tokens)
    assert [r.n_tokens for r in rows] == sorted(set(lengths))
    for r in rows:
        cut = [min(n, r.n_tokens) for n in lengths]
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.docs_within, r.tokens_within, r.tokens_truncated, r.tokens_total) == (len(within), sum(within), sum(cut), sum(lengths))
        assert r.share_within == pytest.approx(len(within) / len(lengths))
    for limit in (0, 2, 1500, 10**6):
        assert truncated_total(limits, limit) == sum(min(n, limit) for n in lengths)
    assert context_limits(length_histogram(df.limit(0), default_rank_path())).count() == 0


def test_long_white_space_is_encoded_like_short():
    with open(default_rank_path(), "rb") as f:
        encoding = encoder(f.read())
    text = "a" + " " * 30_000 + "b\n"
    assert encoded_length(text, encoding) == len(encoding.encode_ordinary(text))
    assert encoded_length(" " * 2_000_000, encoding) > 0
