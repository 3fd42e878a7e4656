import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from saleslens.llm import packing, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "'s", "'LL", "a", "The", "É", "é", "1", "234", ".", "!!", "<|endoftext|>",
             "<|startoftext|>", " ", "中文", "🙂", "x" * 40, "\x1c", "　", "ΑΣ", "İ", "ß", "\x85", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    return [None, "", " ", "y" * 60_000, "long text, " * 5000, *texts]


def test_counts_equal_those_of_the_tokenizer_library(documents):
    texts = odd_texts()
    library = Tokenizer.from_file(BYTES)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(texts), BYTES).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_other_vocabularies_are_refused():
    with open(WORDS, encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.TokenCounter(file.read())


def test_sequences_rebuild_every_document(documents):
    texts = odd_texts()
    library = Tokenizer.from_file(WORDS)
    rows = packing.pack(documents(texts), WORDS).collect()
    own = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(own.setdefault(r.doc_id, [])) and r.length == len(ids) and r.offset == 0
        assert r.length <= 2048 and r.length & (r.length - 1) == 0
        own[r.doc_id] += ids
    assert own == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(own[r.doc_id]) for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_piece_lengths():
    assert packing.piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert packing.piece_lengths(0, 2048) == []


def test_empty_table_and_buckets(documents, spark, tmp_path):
    assert packing.pack(documents([]), WORDS).count() == 0
    assert token_counts.count_tokens(documents([]), BYTES).count() == 0
    packing.write_buckets(packing.pack(documents(["one two three", "four"]), WORDS), str(tmp_path / "buckets"))
    assert {p.name for p in (tmp_path / "buckets").glob("length=*")} == {
        f"length={r.length}" for r in packing.pack(documents(["one two three", "four"]), WORDS).collect()}


def test_remembered_pieces_are_bounded_by_their_length(monkeypatch):
    with open(WORDS, encoding="utf-8") as file:
        spec = file.read()
    texts = [chr(0x4E00 + i) * 300 + f" word{i}" for i in range(200)]
    want = packing.PieceIds(spec).texts(texts)
    monkeypatch.setattr(packing, "MEMORY_BYTES", 100_000)
    ids = packing.PieceIds(spec)
    assert [ids.texts([t])[0] for t in texts] == want
    assert len(ids) < 40
