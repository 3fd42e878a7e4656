import random

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir(folder))
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "test")
        assert 0.8 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir(folder))
    assert packed.select("doc_id").distinct().count() == before


def test_rows_are_documents_of_their_own(spark, tmp_path):
    """Repeated and missing ids, and columns named like those that stages use."""
    rng = random.Random(3)

    def prose(words=60):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))

    shared, unique, leaked, line = prose(), prose(), prose(), prose(8)
    texts = [(1, shared), (5, shared), (5, unique), (7, f"{unique} x"), (7, leaked), (None, prose()), (None, prose()),
             (8, "same row"), (8, "same row"), (9, None), (9, "")]
    texts += [(i, f"{prose()}\n{line}") for i in (20, 20, 21, 22)]
    names = ["keep", "kept", "n_lines", "n_dropped", "toxicity", "row", "group_id", "bits", "slice", "band"]
    rows = [(i, t, len(t or ""), *[f"{place} {name}" for name in names]) for place, (i, t) in enumerate(texts)]
    schema = "doc_id long, text string, n_chars int, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, removed = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    places = set(range(len(rows)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
        kept = {int(r.keep.split()[0]): r for r in docs.collect()}
        removed[name], places = places - set(kept), set(kept)
        for place, r in kept.items():
            assert tuple(r[n] for n in names) == rows[place][3:] and r.doc_id == rows[place][0]
            assert r.n_chars == len(r.text or "")
        if name == "line dedup":
            assert [p for p in range(11, 15) if line in kept[p].text] == [14]
            assert all(kept[p].text == texts[p][1] for p in range(9))
    assert removed == {"toxicity": set(), "line dedup": set(), "near dedup": {1, 3, 8}, "decontamination": {4}}


def test_empty_tables(spark, documents, tmp_path):
    empty = documents([])
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
