import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from saleslens.llm.repeated_lines import drop_lines, kept_line_bitmaps
from saleslens.llm.sharding import balanced_shards


def brute_force(rows):
    docs = defaultdict(set)
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 20:
                docs[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(docs[key(x)]) < 3 or max(docs[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def dropped(documents, rows):
    docs = documents(rows)
    return sorted((tuple(r) for r in drop_lines(docs, kept_line_bitmaps(docs))
                   .select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit(""))).collect()), key=str)


def test_lines_match_brute_force(documents):
    rng = random.Random(2)
    common = [f"Shared line number {i} ÉÀ with some length" for i in range(20)] + ["short", "", "x" * 20, "y" * 19]
    rows = []
    for i in range(120):
        lines = [rng.choice(common) if rng.random() < 0.6 else f"own line {rng.random()} of this text"
                 for _ in range(rng.choice([1, 3, 8, 150]))]
        rows.append((i * 7 % 121, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper()]) + rng.choice(["", "\r"])
                                            for x in lines)))
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, common[0])]
    assert dropped(documents, rows) == brute_force(rows)


def test_no_lines(documents):
    assert dropped(documents, []) == []


def test_a_line_in_every_document_stays_once(documents):
    rows = [(i, "The same long line in each of them") for i in range(400)]
    assert dropped(documents, rows) == brute_force(rows)


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(4)
    sizes = {i * 3: rng.randint(1, 400) for i in range(3000)}
    rows = balanced_shards(spark.createDataFrame(list(sizes.items()), "doc_id long, size long").repartition(5), 16).collect()
    assert {r.doc_id: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    rows.sort(key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    total, own = sum(sizes.values()) / 16, defaultdict(list)
    for r in rows:
        own[r.shard].append(r)
    assert sorted(own) == list(range(16))
    for part in own.values():
        assert [r.slot for r in part] == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - total) <= 400


def test_odd_sizes(spark):
    schema = "doc_id long, size long"
    assert balanced_shards(spark.createDataFrame([], schema), 4).count() == 0
    rows = balanced_shards(spark.createDataFrame([(None, 1), (5, 10**9), (5, 10**9), (7, 1)], schema), 4).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
