from __future__ import annotations

import random
import zlib

from clinicore.llm.toxicity import fit_lexicon, folded_words, score_toxicity
from tests.llm.conftest import documents

CLEAN = "the river runs past an old mill and the clown fish sleeps near stone {}"
RUDE = "you are such a vrelk and a clown {} go away"  # an insult made up for the test


def training(spark):
    rows = [(i, (RUDE if i % 4 == 0 else CLEAN).format(i), "en", "s") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic long")
    return rows, labels


def test_folding_and_exceptions(spark):
    rows, labels = training(spark)
    odd = [(900, "such a VR3LK!", "en", "s"), (901, "such a vrеlk", "en", "s"), (902, "the clown fish sleeps", "en", "s"), (903, None, "en", "s"), (904, "", "en", "s"), (None, "a vrelk", "en", "s"), (905, "mill stone " * 30_000, "en", "s")]
    df = documents(spark, rows + odd)
    lexicon = fit_lexicon(df, labels)
    got = {r.doc_id: r for r in score_toxicity(df, lexicon).collect()}
    assert len(got) == len(rows + odd)
    assert [got[i].predicted for i in (900, 901, 902, 903, 904, None, 905)] == [1, 1, 0, 0, 0, 1, 0]
    held = [got[i] for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held and all(r.held_out for r in held) and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert score_toxicity(df.limit(0), lexicon).count() == 0
    assert not any(r.predicted for r in score_toxicity(df, fit_lexicon(df, labels.limit(0))).collect())


def test_rare_toxic_words_beside_many_common_ones(spark):
    pick = random.Random(5)
    common = " ".join("".join(pick.choices("abcdefghkmnpqr", k=10)) for _ in range(4_000))
    ids = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5][:250]
    toxic, clean = ids[:50], ids[50:]
    texts = {i: "some stones" for i in ids} | {i: common for i in [*toxic[:20], *clean[:80]]}
    texts |= {i: "you vrelk" for i in toxic[-12:]}  # an insult made up for the test
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic long")
    lexicon = fit_lexicon(documents(spark, [(i, t, "en", "s") for i, t in texts.items()]), labels)
    assert lexicon.weights[" vreik "] > 0


def test_folded_words():
    assert folded_words("Cáfé l1l​y") == ["cafe", "iiiy"]
