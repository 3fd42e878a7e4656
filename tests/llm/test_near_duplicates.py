import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from saleslens.llm.components import connected_components
from saleslens.llm.near_duplicates import bitmaps, near_duplicate_groups, signatures, word_runs


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    group = {d: d for d, _ in rows}
    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    for (a, s), (b, t) in combinations(rows, 2):
        x, y = runs(s), runs(t)
        if x and y and len(x & y) >= 0.8 * len(x | y):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {d: root(d) for d in group}


def grouped(documents, rows):
    return {r.doc_id: r.group_id for r in near_duplicate_groups(documents(rows)).collect()}


def test_groups_match_brute_force(documents):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for n in [3, 8, 40, 40, 120, 120, 300]:
        base = [rng.choice(words) for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 6])):
                copy[rng.randrange(n)] = rng.choice(words)
            rows.append((len(rows) * 13 % 997, " ".join(copy)))
    rows += [(2000 + i, " ".join(rng.choice(words) for _ in range(60))) for i in range(40)]
    assert grouped(documents, rows) == brute_force(rows)


def test_copies_that_repeat_a_passage_are_grouped(documents):
    rows = []
    for i in range(10):
        words, passage = (" ".join(f"{k}{i}x{j}" for j in range(n)) for k, n in (("w", 100), ("p", 20)))
        rows += [(2 * i, f"{words} {passage}"), (2 * i + 1, " ".join([words] + [passage] * 50))]
    assert grouped(documents, rows) == {d: d // 2 * 2 for d, _ in rows}


def test_odd_rows(documents):
    text = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, " "), (4, text), (5, text), (6, "one"), (7, "one"), (8, "é"), (9, "x " * 70_000)]
    assert grouped(documents, rows) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9}
    assert grouped(documents, []) == {}
    assert near_duplicate_groups(documents(rows)).columns == ["doc_id", "group_id", "n_verified_links"]
    assert near_duplicate_groups(documents([(None, text), (1, text), (1, text)])).count() == 3


def test_bitmaps_never_claim_too_many_differing_runs():
    rng = np.random.default_rng(5)
    for size in (3, 200, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size, dtype=np.uint32)) for _ in range(2))
        made = bitmaps(np.repeat([0, 1], [len(a), len(b)]), np.r_[a, b], 2)
        differing = sum(int(x).bit_count() for x in (made[0] ^ made[1]).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))


def test_signatures_estimate_probability_jaccard():
    texts = ["a a a b c d e f g h", "a b b c d e f x y z"]
    text, run, count = word_runs(pa.array(texts), 1)
    made = signatures(text, run, count.astype(float), 2, 20_000)
    p, q = ({w: t.split().count(w) for w in t.split()} for t in texts)
    exact = sum(1 / sum(max(p.get(v, 0) / p[w], q.get(v, 0) / q[w]) for v in {*p, *q}) for w in p.keys() & q.keys())
    assert abs(np.mean(made[0] == made[1]) - exact) < 0.02


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 300), (100, 300), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 100, 300: 100}
