import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from saleslens.llm import language_model
from saleslens.llm.elias_fano import EliasFano
from saleslens.llm.language_model import SMOOTHING, document_scores, score_texts
from tests.conftest import data_dir


def test_elias_fano_round_trip_and_successor():
    rng = np.random.default_rng(6)
    for top in (3, 1000, 2**40, 2**63):
        values = np.sort(rng.integers(0, top, 500, dtype=np.uint64))
        wanted = np.r_[values, rng.integers(0, top, 500, dtype=np.uint64), np.uint64(top)]
        coded = EliasFano(values)
        assert (coded.values() == values).all()
        assert (coded.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_scores_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)  # several blocks and shards on a small table
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["The", "the", "of", "É", "é"] + [f"w{rng.randrange(300)}"] * 5) for _ in range(rng.randint(0, 90)))
             for _ in range(300)] + [None, "", "only-here"]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    train = [t for i, t in enumerate(tokens) if i % 5]
    single = Counter(w for t in train for w in t)
    double = Counter(p for t in train for p in zip([None] + t, t))
    total = sum(single.values())
    got = {r.doc_id: r for r in score_texts(documents(texts), F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(tokens):
        base = [(single[w] + 1) / (total + len(single) + 1) for w in own]
        after = [(double[u, w] + SMOOTHING * b) / (single[u] + SMOOTHING) for u, w, b in zip([None] + own, own, base)]
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), total)
        assert got[i].n_known == sum(single[w] > 0 for w in own)
        assert math.isclose(got[i].base_score, sum(map(math.log10, base)), rel_tol=1e-9)
        assert abs(got[i].score - sum(map(math.log10, after))) <= len(own) / language_model.STEP


def test_rare_words_are_contexts_of_their_own(documents):
    """Each of 40,000 words is followed by its own other word, so that pair is likelier than one with the next."""
    pairs = [f"a{i} b{i}" for i in range(40_000)]
    texts = [" ".join(pairs[i:i + 400]) for i in range(0, len(pairs), 400)]
    texts += pairs[:30] + [f"a{i} b{i + 1}" for i in range(30)]
    score = {r.doc_id: r.score for r in score_texts(documents(texts), F.col("doc_id") < 100).collect()}
    assert all(score[100 + i] > score[130 + i] + 1 for i in range(30))


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    row = document_scores(spark, data_dir("sf0.01")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]


def test_odd_rows(documents):
    assert score_texts(documents([]), F.lit(True)).count() == 0
    assert score_texts(documents(["a b", "a b"]), F.lit(False)).first().train_tokens == 0
    assert score_texts(documents([(None, "a"), (1, "a"), (1, "a"), (2, "a " * 60_000)]), F.lit(True)).count() == 4
