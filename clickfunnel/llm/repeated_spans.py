"""Remove byte spans that an earlier document has too, with suffix arrays over shards of the corpus.

Two strings of 50 bytes can only be equal if the lowest hash among their runs of 18 bytes is. Consecutive strings with the same
lowest hash form a piece of text, and pieces are dealt into shards by that hash, so equal strings always meet in one shard.
There a suffix array, built by induced sorting, brings them next to each other, and the prefixes that neighbours have in common
tell where they agree for 50 bytes or more. The smallest document of such neighbours owns the string; all others lose it.

Most text is unique or a plain copy, so shards first only see hashes of the pieces in each block of documents. Where a smaller document has
a whole piece, all its strings are lost and its text isn't needed. Only the smallest document with a piece sends its text, and only if
the same lowest hash stands in other pieces too. A hash with very many different pieces would fill one shard with their text; its
strings are sent one by one and dealt by their own hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.suffixes import common_prefixes, suffix_array
from clickfunnel.llm.words import mix, run_hashes
from clickfunnel.plans.storage import stage_table

SPAN = 50
RUN = 18
LONGEST = 64  # strings in a piece; their answers fit one number
BLOCK_BYTES, SHARD_BYTES, CHUNK = 4_000_000, 16_000_000, 1 << 15
MANY_BLOCKS = 50_000
FIRST, EARLIER, SHARED, FREQUENT = 0, 1, 2, 3
BETWEEN = b"\xff"  # never part of UTF-8

_values = np.random.Generator(np.random.PCG64(12)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _packed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpacked(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _places(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each of ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def lowest_runs(values: np.ndarray) -> np.ndarray:
    """For each string of 50 ``values`` the lowest hash of a run of 18 in it."""
    hashes, pairs = values, values[:-1] * np.uint64(_BASE) + values[1:]
    for length in (1, 2, 4, 8):
        hashes = hashes[:-length] * np.uint64(pow(_BASE, length, 2**64)) + hashes[length:]
    lowest = mix(hashes[:-2] * np.uint64(pow(_BASE, 2, 2**64)) + pairs[16:])
    for width in (1, 2, 4, 8, 16, 1):  # 33 runs
        lowest = np.minimum(lowest[:-width], lowest[width:])
    return lowest


class Pieces:
    """The pieces of a block of documents, ordered by shard. Of equal pieces ``first`` is the first, ``group`` their number and
    ``least`` the smallest document that has one.

    A slot is a shard and half of the hash that a piece is dealt by. Different hashes rarely share one, and then their text is compared
    in vain.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, text: bytes, shards: int):
        self.ids, self.ends, self.raw, self.shards = np.asarray(ids), np.cumsum(sizes), _unpacked(text), shards
        whole = np.arange(SPAN, len(self.raw) + SPAN) <= np.repeat(self.ends, sizes)
        none = np.zeros(0, np.uint64)
        found = [(none, np.zeros(0, np.int64), np.zeros(0, np.int64), none)]
        for at in range(0, len(self.raw) - SPAN + 1, CHUNK):
            values = _values[self.raw[at : at + CHUNK + SPAN - 1]]
            keys = lowest_runs(values)
            usable = whole[at : at + len(keys)]
            first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (usable[1:] != usable[:-1]))))
            strings = np.diff(first, append=len(keys))
            first, strings = _cut(first[usable[first]], strings[usable[first]], LONGEST)
            found.append((keys[first], first + at, strings, run_hashes(values, first, first + strings + SPAN - 1)))
        keys, *others = map(np.concatenate, zip(*found, strict=True))
        self._order(self._slots(keys), *others)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys % np.uint64(self.shards) << np.uint64(32) | keys >> np.uint64(32)

    def _order(self, slots: np.ndarray, starts: np.ndarray, strings: np.ndarray, content: np.ndarray) -> None:
        order = np.lexsort((content, slots))
        self.slots, self.starts, self.strings, self.content = slots[order], starts[order], strings[order], content[order]
        self.docs = self.ids[np.searchsorted(self.ends, self.starts, "right")]
        self.first = _changes(self.slots, self.content, self.strings)
        self.group = np.repeat(np.arange(len(self.first)), np.diff(self.first, append=len(self.slots)))
        self.least = np.minimum.reduceat(self.docs, self.first) if len(self.first) else self.docs

    def by_shard(self, places: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The shards of the pieces at ``places``, and where among these each lies."""
        shards = (self.slots[places] >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
        for at, end in pairwise([*first, len(shards)]):
            yield int(shards[at]), slice(at, end)

    def keep(self, marks: bytes) -> None:
        """Leaves the pieces whose text has to be compared, given the shards' marks for the first of equal pieces. Frequent ones are
        left in single strings. ``copied`` are the pieces that a smaller document has as a whole."""
        marks = np.frombuffer(marks, np.uint8)[self.group]
        copied = (marks == EARLIER) | (self.docs > self.least[self.group])
        self.copied = self.starts[copied], self.strings[copied]
        shared, frequent = ~copied & (marks == SHARED), ~copied & (marks == FREQUENT)
        starts, strings = _cut(self.starts[frequent], self.strings[frequent], 1)
        single = [np.zeros(0, np.uint64)]
        for at in range(0, len(starts), CHUNK // SPAN):
            part = self.raw[starts[at : at + CHUNK // SPAN, None] + np.arange(SPAN)]
            places = np.arange(len(part)) * SPAN
            single.append(run_hashes(_values[part.ravel()], places, places + SPAN))
        single = np.concatenate(single)
        columns = zip((self.slots, self.starts, self.strings, self.content), (self._slots(single), starts, strings, single), strict=True)
        self._order(*(np.concatenate((column[shared], more)) for column, more in columns))

    def owned(self, bits: bytes) -> np.ndarray:
        """Which bytes lie in a string that a smaller document has, given the shards' answers for the first of equal pieces."""
        bits = np.frombuffer(bits, np.uint64)[self.group]
        later = self.docs > self.least[self.group]
        bits = np.where(later, np.uint64(2**64 - 1) >> (64 - self.strings).astype(np.uint64), bits)
        some = np.flatnonzero(bits)
        place = _places(self.strings[some])
        lost = np.repeat(bits[some], self.strings[some]) >> place.astype(np.uint64) & np.uint64(1) > 0
        begins = np.zeros(len(self.raw) + 1, np.int32)
        begins[1:][(np.repeat(self.starts[some], self.strings[some]) + place)[lost]] = 1
        starts, strings = self.copied
        begins[1:][np.repeat(starts, strings) + _places(strings)] = 1
        begins = np.cumsum(begins, dtype=np.int32)
        covered = begins[1:].copy()
        covered[SPAN:] -= begins[1:-SPAN]
        return covered > 0


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in any of the ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(new)


def _cut(starts: np.ndarray, strings: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``most`` strings at most."""
    parts = -(-strings // most)
    before = _places(parts) * most
    return np.repeat(starts, parts) + before, np.minimum(np.repeat(strings, parts) - before, most)


def _blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Documents in blocks of ``most`` bytes, or of one longer document; a block bears the name of its first document."""

    def block() -> pd.DataFrame:
        row = (held[0][0], [key for key, _ in held], [len(text) for _, text in held], _packed(b"".join(text for _, text in held)))
        return pd.DataFrame([row], columns=["block", "ids", "sizes", "text"])

    held, size = [], 0
    for batch in batches:
        for key, text in zip(batch["id"], batch["text"], strict=True):
            if held and size + len(text) > most:
                yield block()
                held, size = [], 0
            held.append((key, text))
            size += len(text)
    if held:
        yield block()


def _judged(hashes: pd.DataFrame, many_blocks: int) -> pd.DataFrame:
    """What a shard knows of each block's pieces: whether a smaller document has the whole piece, and if not, whether its text has to be compared."""
    each = [np.frombuffer(x, np.uint32) for x in hashes["hashes"]]
    ends = np.cumsum([len(x) for x in each])[:-1]
    slots, content, docs = np.concatenate(each), np.frombuffer(b"".join(hashes["content"]), np.uint64), np.frombuffer(b"".join(hashes["docs"]), np.int64)
    order = np.lexsort((content, slots))
    slots, docs = slots[order], docs[order]
    piece = _changes(slots, content[order])
    least = np.minimum.reduceat(docs, piece)
    slot = _changes(slots[piece])
    different = np.diff(slot, append=len(piece))
    # if one document is the smallest for all pieces, no other has a string before it
    compared = np.minimum.reduceat(least, slot) < np.maximum.reduceat(least, slot)
    marks = np.repeat(np.where(compared, np.where(different > many_blocks, FREQUENT, SHARED), FIRST), different)
    copies = np.diff(piece, append=len(slots))
    found = np.empty(len(slots), np.uint8)
    found[order] = np.where(docs > np.repeat(least, copies), EARLIER, np.repeat(marks, copies))
    marks = [_packed(x.tobytes()) for x in np.split(found, ends)]
    return pd.DataFrame({"block": hashes["block"], "shard": hashes["shard"], "found": marks})


def earlier_strings(pieces: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each of the ``pieces``, which ``docs`` have, a bit for each string of 50 bytes that a smaller document has too."""
    number, different = pd.factorize(np.array(pieces, object))
    least = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(least, number, docs)
    sizes = np.array([len(piece) + 1 for piece in different])
    raw = np.frombuffer(BETWEEN.join([*different, b""]), np.uint8)
    symbols = np.zeros(len(raw) + 1, np.uint16)
    symbols[:-1] = raw
    symbols[:-1] += 1
    order = suffix_array(symbols)[1:]
    room = (np.repeat(sizes, sizes) - _places(sizes) - 1).astype(np.int32)
    apart = np.flatnonzero(common_prefixes(raw, order, room)[order] < SPAN)
    owner = np.repeat(least, sizes)
    owner[order] = np.repeat(np.minimum.reduceat(owner[order], apart), np.diff(apart, append=len(order)))

    strings = sizes[number] - SPAN
    place = _places(strings)
    lost = owner[np.repeat((np.cumsum(sizes) - sizes)[number], strings) + place] < np.repeat(docs, strings)
    return np.bitwise_or.reduceat(lost.astype(np.uint64) << place.astype(np.uint64), np.cumsum(strings) - strings)


def _answered(sent: pd.DataFrame) -> pd.DataFrame:
    """The answers of one shard to all blocks."""
    pieces, docs = [], []
    for row in sent.itertuples():
        text, ends = _unpacked(row.text).tobytes(), np.cumsum(np.frombuffer(row.sizes, np.uint8)).tolist()
        pieces += [text[at:end] for at, end in zip([0, *ends], ends, strict=False)]
        docs.append(np.frombuffer(row.docs, np.int64))
    bits = earlier_strings(pieces, np.concatenate(docs))
    answers = [_packed(x.tobytes()) for x in np.split(bits, np.cumsum([len(x) for x in docs])[:-1])]
    return pd.DataFrame({"block": sent["block"], "shard": sent["shard"], "found": answers})


def _of_block(found: DataFrame, name: str) -> DataFrame:
    """All shards' findings about each block, in order of shards."""
    return found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "found"))).alias(name)).select("block", f"{name}.found").withColumnRenamed("found", name)


def _joined(parts: np.ndarray | None) -> bytes:
    return b"".join(_unpacked(part).tobytes() for part in parts) if parts is not None else b""


def remove_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES, many_blocks: int = MANY_BLOCKS) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans`` and the bytes that are left: as ``kept``, or only their SHA-256 as ``kept_sha256`` if ``digest`` is set.

    A byte of the UTF-8 text goes if it lies in a string of 50 bytes that also starts in a document with a smaller key. Strings are judged
    on the input, so a span stays in the first document that has it, and repeats within one document stay. ``n_spans`` counts the gaps.
    Null is the empty text; texts under 50 bytes lose nothing. What is left may begin or end within a character. ``key`` is an integer, unique and not null.
    A hash is frequent if more than ``many_blocks`` blocks would send text for it, each counted once for every different piece.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    blocks = stage_table(docs.mapInPandas(lambda batches: _blocks(batches, block_bytes), "block long, ids array<long>, sizes array<int>, text binary"), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, one: total + one))).first()[0] or 0
    shards = max(1, math.ceil(size / shard_bytes))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            found = Pieces(row.ids, row.sizes, row.text, shards)
            if len(found.first):
                half, content = found.slots[found.first].astype(np.uint32), found.content[found.first]
                rows = [(shard, row.block, half[part].tobytes(), content[part].tobytes(), found.least[part].tobytes()) for shard, part in found.by_shard(found.first)]
                yield pd.DataFrame(rows, columns=["shard", "block", "hashes", "content", "docs"])

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            found = Pieces(row.ids, row.sizes, row.text, shards)
            found.keep(_joined(row.marks))
            rows = []
            for shard, part in found.by_shard(found.first):
                first = found.first[part]
                sizes = found.strings[first] + SPAN - 1
                text = found.raw[np.repeat(found.starts[first], sizes) + _places(sizes)]
                rows.append((shard, row.block, found.least[part].tobytes(), sizes.astype(np.uint8).tobytes(), _packed(text.tobytes())))
            yield pd.DataFrame(rows, columns=["shard", "block", "docs", "sizes", "text"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            found = Pieces(row.ids, row.sizes, row.text, shards)
            found.keep(_joined(row.marks))
            gone, rows, at = found.owned(_joined(row.answers)), [], 0
            for name, end in zip(row.ids, found.ends.tolist(), strict=True):
                lost = gone[at:end]
                removed = int(lost.sum())
                kept = (found.raw[at:end][~lost] if removed else found.raw[at:end]).tobytes()
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum()) if removed else 0
                rows.append((name, end - at, removed, spans, hashlib.sha256(kept).hexdigest() if digest else kept))
                at = end
            yield pd.DataFrame(rows, columns=[key, "n_bytes", "n_removed", "n_spans", result])

    by_shard = blocks.mapInPandas(hashes, "shard long, block long, hashes binary, content binary, docs binary").groupBy("shard")
    marks = by_shard.applyInPandas(lambda group: _judged(group, many_blocks), "block long, shard long, found binary")
    blocks = blocks.join(stage_table(_of_block(marks, "marks"), "shared-pieces"), "block", "left")
    sent = blocks.mapInPandas(shared, "shard long, block long, docs binary, sizes binary, text binary").groupBy("shard")
    answers = sent.applyInPandas(_answered, "block long, shard long, found binary")
    blocks = blocks.join(stage_table(_of_block(answers, "answers"), "earlier-strings"), "block", "left")
    result = "kept_sha256" if digest else "kept"
    return blocks.mapInPandas(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, {result} {'string' if digest else 'binary'}")


def unrepeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the byte spans that earlier documents have, as counts and a digest of what is left."""
    return remove_repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"), digest=True)
