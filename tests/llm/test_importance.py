import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from saleslens.llm.importance import first_rows, resample, resampled_documents
from tests.conftest import data_dir


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(r.encode()) % 10_000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target):
    own, wanted = Counter(), Counter()
    for _, text in docs:
        own.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s, t = own.total(), wanted.total()
    rows = []
    for i, text in docs:
        words, found = runs(text)
        gains = [floor(1000 * log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, words])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:25 * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{data_dir(folder)}/benchmark.parquet").collect()]
    found = sorted(map(tuple, resampled_documents(spark, data_dir(folder)).collect()), key=str)
    assert found == brute_force([tuple(r) for r in docs], target)


def test_first_rows_divides_ties(spark):
    rng = random.Random(8)
    rows = [(rng.choice([-5, 0, 0, 0, 10**12, 3]), rng.randrange(4), i) for i in range(200)]
    table = spark.createDataFrame(rows, "a long, b long, row long").cache()
    for wanted in (0, 1, 30, 77, 150, 199, 200):
        assert sorted(map(tuple, first_rows(table, ["a", "b", "row"], wanted).collect())) == sorted(rows)[:wanted]


def test_odd_rows(spark, documents):
    target = spark.createDataFrame([("The wanted words",), (None,), ("",)], "text string")
    assert resample(documents([]), target).count() == 0
    text = "wanted words " * 3000
    texts = [(5, text), (5, text), (None, text), (6, None), (7, ""), (8, "... !"), (9, "É\x00é ÀB " * 10)]
    rows = resample(documents(texts), target, percent=50).collect()
    assert len(rows) == 7 and sorted(r.rank for r in rows if r.rank) == [1, 2]
    assert all(r.weight == 0 and r.rank is None for r in rows if r.n_features == 0)
    assert resample(documents(texts), target.limit(0), percent=100).where("rank is not null").count() == 4
