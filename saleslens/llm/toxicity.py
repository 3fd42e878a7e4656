"""Tag toxic words with a conditional random field and score documents by them.

The chain has two states, clean and toxic.  Its features are a word and the
beginnings of that word; those that stand much more often in toxic documents
label the tokens the field is trained on.  Most words have no such feature
and share one potential, so a run of them is one power of the same 2 x 2
matrix: forward-backward steps from one telling word to the next and still
gives the exact marginals.

A document's score is a logistic function of its words' marginals, fitted on
labelled documents that the field was not trained on.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table
from saleslens.llm.words import grams, split_words

SAMPLE_ROWS = 5_000      # labelled documents the model is fitted on
MEMORY_WORDS = 600_000
STEMS = range(3, 9)      # lengths of the word beginnings used as features
MIN_DOCS, MIN_EVIDENCE = 4, 20.0
SEGMENT = 32             # words in a training sequence

_RESULT = "struct<score: double, spans: array<struct<start: int, end: int, probability: double>>>"
_EDGES = re.compile(r"^\W+|\W+$")


def features(token: str) -> list[str]:
    word = _EDGES.sub("", token).lower()
    return [f"={word}", *(word[:n] for n in STEMS if n <= len(word))] if word else []


class Chain(NamedTuple):
    """``weights`` by feature, ``bias`` of the toxic state, ``steps[i, j]`` for going from state i to j."""
    weights: dict[str, float]
    bias: float
    steps: np.ndarray

    def weight(self, token: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(token))

    def marginals(self, weights: list[float], places: list[int], length: int) -> tuple[np.ndarray, float]:
        """P(toxic) of the words at ``places``, whose own ``weights`` are not 0, among ``length`` words."""
        if not places:
            return np.zeros(0), 0.0
        ground = np.array([1.0, np.exp(self.bias)])
        step = np.exp(self.steps) * ground
        # step ** n is, but for scale, first + ratio ** n * (1 - first).
        half, det = np.trace(step) / 2, np.linalg.det(step)
        root = np.sqrt(max(half * half - det, 1e-300))
        ratio = (half - root) / (half + root)
        first = (step - (half - root) * np.eye(2)) / (2 * root)
        rest = np.eye(2) - first
        own = np.exp(np.array([[0.0, min(w, 30.0)] for w in weights]))
        gaps = np.diff(places)

        ahead = np.empty((len(places), 2))
        ahead[0] = ground @ (first + ratio ** places[0] * rest) * own[0]
        for i, gap in enumerate(gaps.tolist()):
            ahead[i + 1] = ahead[i] @ (first + ratio ** gap * rest) * own[i + 1]
            ahead[i + 1] /= ahead[i + 1].sum()
        behind = np.empty((len(places), 2))
        behind[-1] = (first + ratio ** (length - 1 - places[-1]) * rest).sum(axis=1)
        for i in range(len(gaps) - 1, -1, -1):
            behind[i] = (first + ratio ** int(gaps[i]) * rest) @ (own[i + 1] * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        toxic = both[:, 1] / both.sum(axis=1)
        return toxic, float(toxic.sum())


def telling_features(texts: list[list[str]], toxic: np.ndarray) -> list[str]:
    """Features that stand in toxic documents far more often than chance has it."""
    counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    for tokens, label in zip(texts, toxic.tolist()):
        counts[bool(label)].update({f for t in set(tokens) for f in features(t)})
    n, m = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    found = []
    for feature, a in counts[True].items():
        b = counts[False][feature]
        if a >= MIN_DOCS and a / n > 4 * b / m:
            expected = (a + b) * n / (n + m)
            evidence = 2 * (a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0))
            if evidence >= MIN_EVIDENCE:
                found.append(feature)
    return sorted(found)


def fit_chain(texts: list[list[str]], toxic: np.ndarray, rounds: int = 80) -> Chain:
    """Train the field by gradient steps on segments of the texts, all of them side by side."""
    names = telling_features(texts, toxic)
    index = {f: i for i, f in enumerate(names)}
    known: dict[str, list[int]] = {}
    rows, labels = [], []
    for tokens, label in zip(texts, toxic.tolist()):
        active = [known.get(t) if t in known else known.setdefault(t, [index[f] for f in features(t) if f in index])
                  for t in tokens]
        for at in range(0, len(tokens), SEGMENT):
            part = active[at:at + SEGMENT]
            if any(part) or at == 0:
                rows.append(part)
                labels.append([int(label and bool(a)) for a in part])
    weights, bias, steps = np.zeros(len(names)), -2.0, np.zeros((2, 2))
    if not names:
        return Chain({}, bias, steps)
    count, width = len(rows), SEGMENT
    inside = np.zeros((count, width), bool)
    truth = np.zeros((count, width))
    for i, own in enumerate(labels):
        inside[i, :len(own)] = True
        truth[i, :len(own)] = own
    cells, ids = np.array([(i * width + j, f) for i, row in enumerate(rows) for j, a in enumerate(row) for f in a]).T
    pairs = inside[:, 1:]
    seen = np.array([[(pairs * (s - truth[:, :-1]) * (e - truth[:, 1:]) * (1 if s == e else -1)).sum()
                      for e in (1, 0)] for s in (1, 0)])  # transitions in the labels, by (from, to)
    rate = np.full(len(names) + 5, 0.1)
    memory = np.zeros((2, len(rate)))
    for turn in range(1, rounds + 1):
        state = np.zeros((count, width, 2))
        state[:, :, 1] = bias + np.bincount(cells, weights[ids], count * width).reshape(count, width)
        state = np.exp(np.clip(state, -30, 30))
        move = np.exp(steps)
        ahead, behind = np.empty_like(state), np.ones_like(state)
        ahead[:, 0] = state[:, 0] / state[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, width):
            ahead[:, t] = ahead[:, t - 1] @ move * state[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            later = (state[:, t + 1] * behind[:, t + 1]) @ move.T
            behind[:, t] = np.where(pairs[:, t, None], later / later.sum(axis=1, keepdims=True), 1.0)
        both = ahead * behind
        error = (truth - both[:, :, 1] / both.sum(axis=2)) * inside
        joint = ahead[:, :-1, :, None] * move * (state[:, 1:] * behind[:, 1:])[:, :, None, :]
        joint *= (pairs / joint.sum(axis=(2, 3)))[:, :, None, None]
        slope = np.r_[np.bincount(ids, error.ravel()[cells], len(names)) - 0.1 * weights, error.sum(),
                      (seen - joint.sum(axis=(0, 1))).ravel() - 0.1 * steps.ravel()]
        memory[0] = 0.9 * memory[0] + 0.1 * slope
        memory[1] = 0.99 * memory[1] + 0.01 * slope * slope
        change = rate * memory[0] / (1 - 0.9 ** turn) / (np.sqrt(memory[1] / (1 - 0.99 ** turn)) + 1e-8)
        weights, bias, steps = weights + change[:-5], bias + change[-5], steps + change[-4:].reshape(2, 2)
    return Chain({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-3}, float(bias), steps)


class Scorer(dict):
    """Scores texts; as a dict, it maps a token to its weight in the chain."""

    def __init__(self, chain: Chain, logistic: np.ndarray | None = None):
        super().__init__()
        self.chain, self.logistic = chain, logistic

    def __missing__(self, token: str) -> float:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        weight = self[token] = self.chain.weight(token)
        return weight

    def evidence(self, tokens: list[str]) -> tuple[np.ndarray, list[int], np.ndarray]:
        weights = np.fromiter(map(self.__getitem__, tokens), float, len(tokens))
        places = np.flatnonzero(weights)
        toxic, total = self.chain.marginals(weights[places].tolist(), places.tolist(), len(tokens))
        return toxic, places.tolist(), np.array([1.0, toxic.max(initial=0.0), np.log1p(total),
                                                 total / (10 + len(tokens)) ** 0.5])

    def __call__(self, text: str) -> dict:
        tokens = text.split()
        toxic, places, evidence = self.evidence(tokens)
        score = 1 / (1 + np.exp(-float(evidence @ self.logistic)))
        spans = []
        if (toxic >= 0.5).any():
            words = [m.span() for m in re.finditer(r"\S+", text)]
            spans = [{"start": words[p][0], "end": words[p][1], "probability": float(m)}
                     for p, m in zip(places, toxic) if m >= 0.5]
        return {"score": score, "spans": spans}


def fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton steps for a logistic regression with a light ridge."""
    beta, ridge = np.zeros(evidence.shape[1]), np.diag([1e-3, *[0.3] * (evidence.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(evidence @ beta, -30, 30)))
        beta += np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + ridge,
                                evidence.T @ (labels - p) - ridge @ beta)
    return beta


def fit_scorer(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Fit on at most ``sample_rows`` rows of ``labelled`` (``doc_id, text, toxic``), chosen by a hash of the id.

    Near copies count once, lest the words of a much-copied text look toxic.
    Rows without a label are left out. Without any toxic row every score is
    the same low one.
    """
    rows = (labelled.select("doc_id", "text", "toxic").where("toxic is not null and text is not null")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).collect())
    distinct = {}
    for row in rows:
        words = split_words(pa.array([row.text])).hash
        distinct.setdefault((int(grams(words, min(5, max(1, len(words)))).min(initial=2**63)), row.toxic), row)
    rows = list(distinct.values())
    texts, toxic = [r.text.split() for r in rows], np.array([float(r.toxic) for r in rows])
    own = np.arange(len(rows)) % 3 > 0
    scorer = Scorer(fit_chain([t for t, o in zip(texts, own) if o], toxic[own]))
    unseen = [t for t, o in zip(texts, own) if not o]
    evidence = np.array([scorer.evidence(t)[2] for t in unseen] or np.zeros((0, 4))).reshape(-1, 4)
    # Half a row of either kind keeps the fit finite when a sample has only one.
    edge = np.array([[1.0, 0, 0, 0], [1.0, 1, 1, 0.3]])
    scorer.logistic = fit_logistic(np.r_[evidence, edge], np.r_[toxic[~own], 0.0, 1.0])
    return scorer


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``toxicity`` to ``docs``: the ``score`` of the whole text and its toxic ``spans``.

    Spans give the first and last + 1 character of a word and its marginal. A
    null text counts as empty, which has no spans and the score of a text
    without any telling word. An own column ``toxicity`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((scorer.chain, scorer.logistic))

    @F.arrow_udf(_RESULT)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Scorer(*model.value)
        kind = pa.struct({"score": pa.float64(), "spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}))})
        for texts in batches:
            yield pa.array([own(t.as_py() or "") for t in texts], kind)

    return docs.withColumn("toxicity", score("text"))


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` labelled documents of the training folds (three of four ids), or all if there are fewer.

    They are chosen from ids and labels alone, those with the lowest hashes.
    Only their ids meet the texts, so that neither the join nor what
    ``fit_scorer`` collects grows with the number of documents.
    """
    place = F.xxhash64("doc_id")
    known = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    # Hashes are spread evenly, so this share of them holds at least sample_rows ids, but for one case in a million.
    share = (sample_rows + 5 * sample_rows ** 0.5 + 10) / max(1, known.count())
    chosen = known if share >= 1 else known.where(place < int(share * 2**64) - 2**63)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document by a model fitted on the labelled training folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = fit_scorer(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    score = F.col("toxicity.score")
    return (score_toxicity(docs, scorer)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"),
                    (score >= threshold).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans")))
