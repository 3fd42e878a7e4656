import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslens.llm.toxicity import Chain, fit_scorer, held_out, labelled_documents, score_toxicity
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return tuple(spark.read.parquet(f"{data_dir('sf0.1')}/{n}.parquet") for n in ("documents", "labels"))


@pytest.fixture(scope="module")
def scorer(tables):
    return fit_scorer(labelled_documents(*tables))


def test_marginals_equal_forward_backward_over_every_word():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = int(rng.integers(1, 40))
        weights = np.where(rng.random(n) < 0.3, rng.normal(0, 3, n), 0)
        chain = Chain({}, float(rng.normal(-2, 1)), rng.normal(0, 1, (2, 2)) + 2 * np.eye(2))
        state = np.exp(np.c_[np.zeros(n), chain.bias + weights])
        ahead, behind = [state[0]], [np.ones(2)]
        for t in range(1, n):
            ahead.append(ahead[-1] @ np.exp(chain.steps) * state[t])
            behind.append(np.exp(chain.steps) @ (state[n - t] * behind[-1]))
        both = np.array(ahead) * np.array(behind[::-1])
        places = np.flatnonzero(weights)
        got, _ = chain.marginals(weights[places].tolist(), places.tolist(), n)
        assert np.allclose(got, (both[:, 1] / both.sum(axis=1))[places])


def test_held_out_documents(tables, scorer):
    docs, labels = tables
    scored = (score_toxicity(docs.where(held_out()), scorer).join(labels, "doc_id")
              .select("toxic", F.col("toxicity.score").alias("score")).toPandas())
    caught = scored.score >= 0.3
    assert caught[scored.toxic == 1].mean() > 0.75
    assert caught[scored.toxic == 0].mean() < 0.02


def test_spans_point_at_words(documents, scorer):
    text = "The thing of ernt\n  you Idiot, and an idiot of them"
    row = score_toxicity(documents([text]), scorer).first()
    assert {text[s.start:s.end] for s in row.toxicity.spans} == {"Idiot,", "idiot"}


def test_odd_rows(spark, documents, scorer):
    docs = documents([None, "", "   ", "a", "word " * 40_000, "idiot " * 9000]).withColumn("toxicity", F.lit("old"))
    scores = [r.toxicity.score for r in score_toxicity(docs, scorer).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores) and scores[5] > 0.3 > scores[0]
    assert score_toxicity(documents([]), scorer).count() == 0
    for rows in ([], [(1, "some text", 0)], [(1, "some text", 1), (2, None, 1), (3, "", None)]):
        plain = fit_scorer(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
        assert 0 <= plain("any text")["score"] <= 1


def test_sample_is_chosen_by_lowest_hash(tables):
    docs, labels = tables
    rows = labelled_documents(docs, labels, sample_rows=300)
    wanted = (docs.join(labels, "doc_id").where(~held_out() & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id")).limit(300))
    assert 300 <= rows.count() < 420
    assert wanted.select("doc_id").exceptAll(rows.select("doc_id")).isEmpty()
    assert labelled_documents(docs, labels, sample_rows=10**6).count() == docs.join(labels, "doc_id").where(
        ~held_out() & F.col("toxic").isNotNull()).count()
