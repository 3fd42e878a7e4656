import random

from saleslens.llm.decontamination import find_leaks

QUESTION = ("Anna buys 12 apples for 3 dollars each and sells the 12 apples to her neighbour Ben. "
            "How much money does Anna earn when every apple is sold for 5 dollars?")
OTHER = "A train leaves the old station at noon and reaches the coast before the evening rain begins to fall."


def leaks(spark, documents, texts, items=((1, QUESTION), (2, OTHER))):
    table = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_leaks(documents(texts), table).collect()}


def test_exact_and_changed_questions_are_found(spark, documents):
    changed = QUESTION.replace("12", "40").replace("Anna", "Olga").replace("Ben", "Igor").replace("5", "7")
    mixed = changed.replace("the 40 apples", "the 41 apples").replace("for 3", "for 4")  # 12 stands for two other values: another question
    found = leaks(spark, documents, [QUESTION, f"Some words before. {changed} And after it.", mixed, OTHER.upper().lower(),
                                     "Nothing of the kind stands in this text, although the old station is there."])
    assert set(found) == {(0, 1), (1, 1), (3, 2)}
    assert not found[0, 1].reparameterised and found[1, 1].reparameterised
    # The word that opens a sentence is no name, so the changed question is found from its second word on.
    assert found[0, 1].start == 0 and found[1, 1].start == 4


def test_verbatim_passages_are_found_beside_a_changed_value(spark, documents):
    one_changed = QUESTION.replace("the 12 apples", "the 13 apples")
    made_equal = QUESTION.replace("12", "7").replace("for 3", "for 7").replace("for 5", "for 7").replace("Anna", "Olga").replace("Ben", "Igor")
    found = leaks(spark, documents, [one_changed, made_equal])
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1].start == 0 and found[1, 1].reparameterised


def test_copies_in_another_letter_case_are_found(spark, documents):
    names = ("When Anna Berg met Carl Dorn in Essen, Fritz Gruber and Hanna Imhof had left for Jena with Karl Lang, "
             "so who stayed with Maria Nolte in Essen on that day of the fair?")
    cases = [names.lower(), names.upper(), names.title(), QUESTION.upper(), QUESTION.title(), QUESTION.swapcase()]
    other = "when dora berg met emil dorn in bonn, hugo gruber and ida imhof had gone to ulm"
    found = leaks(spark, documents, [*cases, other], [(1, names), (2, QUESTION)])
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)}


def test_exact_passages_match_brute_force(spark, documents):
    """Made-up texts of few words: a document leaks when it shares a run of eight words, five of them different."""
    rng = random.Random(4)
    words = "one two six ten red blue Anna Ben".split()
    items = [(i, " ".join(rng.choices(words, k=14))) for i in range(30)]
    texts = [" ".join(rng.choices(words, k=5) + rng.choice(items)[1].split()[:rng.choice([6, 8, 11])]) for _ in range(150)]

    def runs(text):
        own = text.lower().split()
        return {tuple(own[i:i + 8]) for i in range(len(own) - 7) if len(set(own[i:i + 8])) >= 5}

    want = {(d, i) for d, t in enumerate(texts) for i, item in items if runs(t) & runs(item)}
    assert want <= set(leaks(spark, documents, texts, items))


def test_part_of_an_item_is_found(spark, documents):
    half = " ".join(OTHER.split()[4:14])
    assert set(leaks(spark, documents, [f"x y {half} z", " ".join(OTHER.split()[:6])])) == {(0, 2)}


def test_items_without_a_telling_run_are_found_whole(spark, documents):
    short, numbers = "What is the capital of France?", " ".join(f"{i} Anna" for i in range(20))
    texts = [f"They asked: {short.lower()} Nobody knew.", "What is the capital of Spain?", f"So {numbers} it ends", numbers[:-9]]
    found = leaks(spark, documents, texts, [(1, short), (2, numbers), (3, OTHER)])
    assert {k: (r.start, r.words) for k, r in found.items()} == {(0, 1): (2, 6), (2, 2): (1, 40)}


def test_odd_rows(spark, documents):
    numbers = " ".join(str(i) for i in range(60))
    items = [(1, QUESTION), (1, QUESTION), (3, None), (4, ""), (5, "Too short"), (6, numbers), (None, OTHER)]
    assert set(leaks(spark, documents, [None, "", numbers, QUESTION, QUESTION, "ok " * 9000], items)) == {(2, 6), (3, 1), (4, 1)}
    assert leaks(spark, documents, []) == {}
    assert leaks(spark, documents, [QUESTION], []) == {}
