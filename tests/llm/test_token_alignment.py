from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clinicore.llm import token_alignment as alignment
from clinicore.llm.token_alignment import default_paths, inverted_blocks, pair_counts, token_alignment
from tests.llm.conftest import documents

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


def byte_values():
    """The usual table of byte-level vocabularies, written out once more."""
    table, extra = {}, 0
    for b in range(256):
        printable = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        table[chr(b if printable else 256 + extra)] = b
        extra += not printable
    return table


def expected(rows):
    """Rows by brute force, and links and documents of every pair."""
    json_path, model_path = default_paths()
    a_coder, b_coder = Tokenizer.from_file(json_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    a_coder.encode_special_tokens = True
    value = byte_values()
    found, count, docs = [], Counter(), defaultdict(set)
    for place, (doc_id, text) in enumerate(rows):
        a = a_coder.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_coder.encode(text) if text else []
        a_bytes = [bytes(value[c] for c in a_coder.id_to_token(i)) for i in a]
        b_bytes = [bytes([i - 3]) if 3 <= i < 259 else b_coder.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            a, b = [], []
        groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if a_end <= b_end and i < len(a):
                a_end, i = a_end + len(a_bytes[i]), i + 1
                groups[-1][0].append(a[i - 1])
            else:
                b_end, j = b_end + len(b_bytes[j]), j + 1
                groups[-1][1].append(b[j - 1])
            if a_end == b_end:
                links.append((a[i - 1], b[j - 1]))
                groups.append(([], []))
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])
        found.append((doc_id, len(a), len(b), len(groups) - 1, links, sha256(text.encode()).hexdigest() if a else ""))
        count.update(links)
        for pair in links:
            docs[pair].add(place)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = [(i, a, b, g, len(x), sum(count[p] == best[p[1]] for p in x), sum(map(count.get, x)), h) for i, a, b, g, x, h in found]
    return sorted(out, key=str), {(*p, n, len(docs[p])) for p, n in count.items()}


def test_odd_texts_in_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 100)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 700)
    pick = random.Random(6)
    pool = ["the", "Straße", " ", "  ", "\n", "naïve", "<|endoftext|>", "</s>", "<0x41>", "▁", "漢字", "🙂", "1234", "can't", "the the", "\x00", "é", "!?"]
    texts = ["".join(pick.choices(pool, k=pick.randint(1, 40))) for _ in range(150)] + [None, "", " ", "a" * 3000, "the " * 900]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)] + [(None, texts[0], "en", "s"), (3, "the", "en", "s"), (3, "the", "en", "s")]
    df = documents(spark, rows)
    want, pairs = expected([r[:2] for r in rows])
    assert sum(r[3] == 0 for r in want) >= 2 and sum(r[3] > 0 for r in want) > 50
    assert inverted_blocks(df, *default_paths()).select("block").distinct().count() > 8
    assert sorted((tuple(r) for r in token_alignment(df, *default_paths()).collect()), key=str) == want
    assert {tuple(r) for r in pair_counts(inverted_blocks(df, *default_paths())).drop("best").collect()} == pairs
    assert token_alignment(df.limit(0), *default_paths()).count() == 0


def test_odd_table(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted((tuple(r) for r in token_alignment(odd_documents, *default_paths()).collect()), key=str) == expected(rows)[0]


def test_long_white_space_takes_the_other_encoder():
    files = [open(p, "rb").read() for p in default_paths()]
    both = alignment.encoders(*files)
    text = b"a" + b" " * alignment.LONG_TEXT + b"b"
    a, b = both.encode([text])
    assert b"".join(both.a_bytes[i] for i in a[0]) == b"".join(both.b_bytes[i] for i in b[0]) == b" " + text
