"""Cut tokenized documents into training sequences that hold one document each.

A document's length is written as a sum of powers of two, and the document is
cut into pieces of those lengths, the longest first.  Each piece is a sequence
of its own: none crosses documents, none needs padding, and a trainer takes
its batches from the bucket of one length.  Documents are handled on their
own, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saleslens.llm.tables import read_table
from saleslens.llm.words import text_slices

MEMORY_BYTES = 256 << 20           # up to which a task remembers pieces of text with their ids
PIECE_BYTES, CHAR_BYTES = 200, 20  # what a piece takes, and each of its characters with its ids
JOINED_PIECES = 2000
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def _latin_pattern(pattern: str) -> re.Pattern[str]:
    """A vocabulary's pattern for cutting words, for the first 256 code points."""
    latin = list(map(chr, range(256)))
    letters, numbers = (re.escape("".join(filter(kind, latin))) for kind in (str.isalpha, str.isnumeric))
    return re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers))


class PieceIds(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers, remembering up to ``MEMORY_BYTES``.

    The vocabulary must be of the kind that folds case, drops white space and
    marks the end of each piece of a word, so that a text's ids are those of
    its pieces in turn. Words with special strings or of scripts beyond
    Latin-1 are left whole, for the tokenizer to cut.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._held = 0
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("a vocabulary that marks the ends of words is needed")
        vocabulary = spec["model"]["vocab"]
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._latin_pieces = _latin_pattern(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # Special strings, other scripts, and controls on which definitions of white space differ.
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self._uncommon = re.compile("|".join([*special, "[^\0-\x1b\x20-\xff]"])).search
        probe = "One two,\n three's  4 \xc9t\xe9, x_Y's\xbd"
        if self._encode([probe])[0] != self.texts([probe])[0]:
            raise ValueError("the vocabulary's ids depend on more than the pieces of each word")

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [b"".join(i.to_bytes(4, "little") for i in e.ids) for e in found]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece; many are encoded as one text, which is several times as fast."""
        for at in range(0, len(pieces), JOINED_PIECES):
            joined = " ".join(pieces[at:at + JOINED_PIECES])
            ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for end in (4 * (np.flatnonzero(self._last[ids]) + 1)).tolist():
                yield data[start:end]
                start = end

    def _cut(self, text: str) -> list[str]:
        if not self._uncommon(text):
            return self._latin_pieces(text.lower())
        pieces = []
        for word in text.replace("\n", " ").split(" "):
            pieces += [word] if self._uncommon(word) else self._latin_pieces(word.lower())
        return pieces

    def texts(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self._cut, texts))
        new = list(filterfalse(self.__contains__, set().union(*cut)))
        self._held += PIECE_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
        if self._held > MEMORY_BYTES:
            self.clear()
            new = list(set().union(*cut))
            self._held = PIECE_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
        whole = list(filter(self._uncommon, new))
        self.update(zip(whole, self._encode(whole)))
        new = list(filterfalse(self.__contains__, new)) if whole else new
        self.update(zip(new, self._encode_pieces(new), strict=True))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in cut]


_VOCABULARIES: dict[str, PieceIds] = {}


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, the largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Training sequences of the documents' ids, each followed by ``end_id``.

    Returns one row per sequence: ``doc_id``, ``start`` (ids of the document
    before it), ``length`` (a power of two up to ``longest``), ``ids``
    (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` (unique)
    and ``offset`` in the sequence, which is always 0.  A null or empty text
    gives the one sequence that holds ``end_id``.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer.value not in _VOCABULARIES:
            _VOCABULARIES.clear()
            _VOCABULARIES[tokenizer.value] = PieceIds(tokenizer.value)
        vocabulary = _VOCABULARIES[tokenizer.value]
        for batch in batches:
            for part in text_slices(batch):
                ids = vocabulary.texts([t or "" for t in part.column("text").to_pylist()])
                rows = []
                for doc, own in zip(part.column("doc_id").to_pylist(), ids):
                    own += end
                    start = 0
                    for length in piece_lengths(len(own) // 4, longest):
                        rows.append((doc, start, length, own[4 * start:4 * (start + length)], len(own) // 4))
                        start += length
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return (docs.select("doc_id", "text").mapInArrow(cut, _PIECES)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, for batches of equally long sequences."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every id of every document went, with a checksum of each sequence."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
