"""Pack tokenised documents into sequences of a fixed length with little padding.

A document longer than a sequence is cut into full pieces and a rest. Pieces are dealt at random into groups
of bounded size. Within a group, first-fit decreasing places each piece, longest first, in the first
sequence that still has room; a tournament tree over the free room finds it in logarithmic time. Groups
are independent tasks, and the padding of a group of thousands of pieces is that of the whole.
"""

from __future__ import annotations

import math
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickfunnel.plans.storage import stage_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
HELD_IDS = 500_000
SYMBOLS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"  # no apostrophe, bar or angle bracket: the tokenizer has own tokens with these
_SHIFTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]  # bytes whose letters follow from 256; others stand for themselves
_LETTER_OF_BYTE = {byte: chr(256 + i) for i, byte in enumerate(_SHIFTED)}
PIECE_FIELDS = "start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, kept for the words seen last.

    The tokenizer drops white space, ignores case and never joins letters or digits with what follows them. So a text's
    ids are those of its words, and those of a word are the ids of its stem and of the symbols behind it.
    """

    def __init__(self, path: str, most: int = 300_000):
        super().__init__()
        self.tokenizer, self.most, self.older = Tokenizer.from_file(path), most, {}
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encoded(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(word) <= 100:
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        stem = word.rstrip(SYMBOLS)
        if len(stem) < len(word) and stem.isalnum() and stem[-1].lower()[-1].isalnum():  # a dotted capital I ends in a mark that takes symbols along
            return self[stem] + self[word[len(stem) :]]
        lower = word.lower()
        if lower.isalpha() and max(lower) < "\u0250":  # Latin letters: nothing to compose or split, which costs more than the model
            return _numbers([token.id for token in self.model.tokenize(_byte_letters(lower))]) if lower == word else self[lower]
        return _numbers(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join([*map(self.__getitem__, words), _numbers([END_OF_DOCUMENT])]), "<u4")


def _byte_letters(word: str) -> str:
    """The UTF-8 bytes of ``word`` as the letters that the tokenizer's vocabulary is written in."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_LETTER_OF_BYTE)


def _numbers(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenize(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each document's whole text, which ends in the id 1.

    Columns: ``key, start, length, ids_crc32, doc_tokens``, and ``ids`` if asked for. Null text is empty text, whose
    one piece is the final id. The checksum is over the ids as little-endian 32-bit numbers. Executors read the
    tokenizer from ``tokenizer_path``, which each machine must have.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_path)
        columns = [key, "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
        for batch in batches:
            rows, held = [], 0
            for name, text in zip(batch[key], batch["text"], strict=True):
                ids = words.of(text)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    row = (name, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
                    held += len(piece)
                    if held > HELD_IDS:  # what a task holds doesn't follow the length of its documents
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(key, "text").mapInPandas(cut, f"`{key}` {kind}, {PIECE_FIELDS}" + ", ids array<int>" * with_ids)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence and its offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it; the leaves are the sequences
    places, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        places[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return places, offsets


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 4096, seed: int = 5) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored ``pieces``, each of length 1 to ``capacity``.

    A sequence's pieces stand without gaps from offset 0. Equal lengths are placed in any order; repeated rows are
    pieces of their own. An empty table gives an empty one. ``pieces`` must be a stored table, so that a lost
    task draws the same groups again.
    """
    groups = max(1, math.ceil(pieces.count() / group_size))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        places, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(group["_group"].to_numpy() << 32) + places, offset=offsets).drop(columns="_group")

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    dealt = pieces.withColumn("_group", F.floor(F.rand(seed) * groups))
    return dealt.groupBy("_group").applyInPandas(place, f"{fields}, sequence_id long, offset long")


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(stage_table(tokenize(docs, tokenizer_path, with_ids=False), "pieces"))
