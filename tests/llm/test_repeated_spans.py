"""Removal of repeated byte spans and its suffix arrays, against direct computations. All texts are made up."""

import random

import numpy as np
import pandas as pd
import pytest

from clickfunnel.llm import repeated_spans
from clickfunnel.llm.suffixes import common_prefixes, suffix_array

SPAN = repeated_spans.SPAN


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    for trial in range(600):
        text = [rng.randint(1, rng.choice([1, 2, 3, 10, 200])) for _ in range(rng.randint(0, 40))] * rng.choice([1, 3])
        symbols = np.array([*text, 0], np.int32)
        order = suffix_array(symbols)
        assert order.tolist() == sorted(range(len(symbols)), key=lambda at: symbols[at:].tolist())
        room = np.arange(len(symbols), 0, -1) if trial % 2 else 7 - np.arange(len(symbols)) % 7
        shared = common_prefixes(symbols.astype(np.uint8), order, room)
        for before, at in zip([None, *order[:-1]], order, strict=True):
            length = 0
            while before is not None and max(before, at) + length < len(symbols) and symbols[before + length] == symbols[at + length]:
                length += 1
            assert shared[at] == min(length, room[at])


def direct(rows):
    """Each string of 50 bytes looked up in a table of the smallest document that has it."""
    texts, owner = {key: (text or "").encode() for key, text in rows}, {}
    for key in sorted(texts):
        for at in range(len(texts[key]) - SPAN + 1):
            owner.setdefault(texts[key][at : at + SPAN], key)
    found = []
    for key, text in sorted(texts.items()):
        gone = [False] * len(text)
        for at in range(len(text) - SPAN + 1):
            if owner[text[at : at + SPAN]] < key:
                gone[at : at + SPAN] = [True] * SPAN
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        found.append((key, len(text), sum(gone), spans, bytes(c for c, lost in zip(text, gone, strict=True) if not lost)))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "bc", "é", "漢字", "under", "standing", "\x00", "  ", "\n", "ab" * 9]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(30) for _ in range(6)] + ["x" * 400, "xy" * 90, "z" * 49, "w" * 50]
    rows = []
    for key in range(150):
        parts = [prose(rng.randint(0, 40))] + rng.choices(passages, k=rng.randint(0, 3)) + [prose(rng.randint(0, 10))]
        rng.shuffle(parts)
        rows.append((rng.choice([-1, 1]) * (key * 7 + 3), "".join(parts)))
    rows += [(5000, rows[3][1]), (5001, rows[3][1]), (-5000, rows[3][1]), (5002, None), (5003, ""), (5004, "short"), (5005, "q" * 3000), (5006, "q" * 99 + "r" + "q" * 70)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("block_bytes", "many_blocks"), [(4_000_000, 1000), (3000, 1000), (3000, 3), (1, 1)])
def test_spans_equal_a_direct_search(spark, rows, block_bytes, many_blocks):
    """Also with many small blocks, and with hashes that count as frequent early."""
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, block int, kept string").coalesce(3)
    found = repeated_spans.remove_repeated_spans(docs, block_bytes=block_bytes, shard_bytes=5000, many_blocks=many_blocks).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == direct(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_spans.remove_repeated_spans(docs).count() == 0


def test_text_is_compared_only_where_a_piece_differs():
    """Three blocks and four hashes: a copied piece, one of its own, and a hash with two different pieces of which one is copied."""
    blocks = [([1, 2, 4], [11, 12, 14], [5, 5, 5]), ([1, 3, 4], [11, 13, 15], [7, 7, 7]), ([4], [14], [9])]
    packed = [(name, 0, *(np.array(x, kind).tobytes() for x, kind in zip(block, (np.uint32, np.uint64, np.int64), strict=True))) for name, block in enumerate(blocks)]
    found = repeated_spans._judged(pd.DataFrame(packed, columns=["block", "shard", "hashes", "content", "docs"]), 1000)
    first, earlier, shared = repeated_spans.FIRST, repeated_spans.EARLIER, repeated_spans.SHARED
    assert [repeated_spans._unpacked(x).tolist() for x in found["found"]] == [[first, first, shared], [earlier, first, shared], [earlier]]
