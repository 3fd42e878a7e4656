import random

from saleslens.llm.repeated_spans import remove_repeated_spans


def brute_force(rows, window):
    first = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def check(documents, rows, window=13):
    got = remove_repeated_spans(documents(rows), window).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, window)


def test_matches_brute_force_on_shared_and_edited_passages(documents):
    rng = random.Random(5)
    vocabulary = ["the", "of", "a"] * 6 + [f"w{i}" for i in range(60)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.5 and passage:
                passage[rng.randrange(len(passage))] = rng.choice(vocabulary)
            words += passage[rng.randint(0, 4):] + [rng.choice(vocabulary) for _ in range(rng.randint(0, 9))]
        rows.append((i * 3 % 151, rng.choice([" ", "\n", "\t "]).join(words)))
    check(documents, rows)


def test_odd_rows(documents):
    line = " ".join(f"word{i}" for i in range(13))
    check(documents, [(0, None), (1, ""), (2, " \n "), (3, line), (4, line), (5, line + " more"), (None, line),
                      (6, "same " * 40), (7, "same " * 15), (8, "é ü " * 14), (9, line.upper()), (10, "x" * 50_000)])


def test_empty_table_and_repeated_rows(documents):
    check(documents, [])
    text = " ".join(f"v{i}" for i in range(30))
    check(documents, [(1, text), (1, text), (2, text)])
