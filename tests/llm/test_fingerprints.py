import random

from saleslens.llm.fingerprints import differing_branches, edit_trials, fingerprint, likeness


def check(documents, rows):
    got = {r.doc_id: r for r in edit_trials(documents(rows)).collect()}
    ordered = sorted((d, t or "") for d, t in rows)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[doc].n_chars == len(text) and got[doc].edited_text == edited
        assert got[doc].fingerprint == fingerprint(text) and got[doc].edited_fingerprint == fingerprint(edited)
        assert got[doc].near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert got[doc].near_next == likeness(fingerprint(text), fingerprint(after))
    return got


def test_every_document_meets_its_successor(documents):
    rng = random.Random(8)
    words = ["über", "the", "🙂", "line\n", "\n\n", "paragraph", "of", "words"]
    rows = [(i * 37 % 1009, " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(rng.randint(0, 80))))
            for i in range(500)]
    got = check(documents, rows)
    assert sum(r.near_edited > r.near_next for r in got.values()) > 470


def test_odd_rows(documents):
    check(documents, [(4, None)])
    check(documents, [(-5, ""), (0, None), (9, "a"), (10, "word " * 50_000), (2**60, "é\n")])
    assert edit_trials(documents([])).count() == 0
    assert edit_trials(documents([(None, "a"), (None, "b"), (3, "c"), (3, "c"), (3, "d")])).count() == 5


def test_differing_branches_locate_an_edit():
    text = "First section\nwith two paragraphs\n\nSecond section\nits second paragraph\nits third one"
    edited = text.replace("its second", "its changed second")
    assert differing_branches(fingerprint(text), fingerprint(edited)) == [(1, 1)]
    assert differing_branches(fingerprint(text), fingerprint(text)) == []
    assert 0.5 < likeness(fingerprint(text), fingerprint(edited)) < 1
    assert fingerprint("a b") != fingerprint("a  b") != fingerprint("a\n b")


def test_search_goes_down_only_where_digests_differ():
    texts = [f"First one\n{word} two\n\nSecond part\nwith more" for word in ("old", "new")]
    old, new = map(fingerprint, texts)
    # A made-up fingerprint whose second section has other leaves under the same digest: nobody looks at them.
    head, _, tail = new.rpartition("-")
    assert differing_branches(old, f"{head}-{'0' * len(tail)}") == [(0, 1)]
    assert differing_branches(old, fingerprint(texts[0] + "\n\nThird part\nhere")) == [(2, 0), (2, 1)]


def test_inserted_words_leave_most_leaves_alone():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(2000)]
    mark = fingerprint(" ".join(words))
    for place in (0, 700, 1999):
        changed = " ".join([*words[:place], "X", *words[place:]])
        assert 0.95 < likeness(mark, fingerprint(changed)) < 1
    assert likeness(mark, fingerprint(" ".join(reversed(words)))) < 0.1
    assert likeness(fingerprint("x" * 5000), fingerprint("x" * 5000 + "y")) > 0.5
