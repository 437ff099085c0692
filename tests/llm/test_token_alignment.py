"""Token alignment against a direct computation. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickfunnel.llm import token_alignment as ta


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def direct(texts, folder):
    """Groups and links token by token, with the byte-level tokenizer's own library."""
    pair = ta.tokenizers(*(os.path.join(folder, name) for name in (ta.BYTE_BPE_FILE, ta.PIECE_BPE_FILE)))
    tokenizer = Tokenizer.from_file(os.path.join(folder, ta.BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    groups = {}
    for key, text in texts.items():
        groups[key] = []
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        first, second = [pair.first_bytes[i] for i in a], [pair.second_bytes[i] for i in b]
        if not text or not b"".join(first) == b"".join(second) == (" " + text).encode():
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in first]).tolist(), np.cumsum([len(x) for x in second]).tolist()
        start = 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups[key].append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
            start = end
    links = {key: [(x, y) for one, two in found for x in one for y in two] for key, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for key, found in groups.items():
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in found)
        yield {
            "doc_id": key, "n_a": sum(len(one) for one, _ in found), "n_b": sum(len(two) for _, two in found), "n_groups": len(found),
            "n_links": len(links[key]), "n_best": sum(counts[x] == highest[x[0]] for x in links[key]),
            "count_sum": sum(counts[x] for x in links[key]), "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if found else "",
        }


@pytest.mark.parametrize("work", [1, 3, 64])
def test_merged_groups_equal_a_plain_merge(work):
    rng = np.random.default_rng(work)
    for size in (1, 5, 40, 300):
        end = size * 3
        a, b = (np.unique(np.append(rng.integers(1, end, size), end)) for _ in range(2))
        closed = np.intersect1d(a, b)
        found = ta.merged_groups(a, b, work)
        assert np.array_equal(found[0], np.searchsorted(closed, a)) and np.array_equal(found[1], np.searchsorted(closed, b))
    assert [len(x) for x in ta.merged_groups(np.zeros(0, np.int64), np.zeros(0, np.int64), work)] == [0, 0]


def test_links_equal_a_direct_computation(spark, folder):
    rng = random.Random(3)
    words = ["the", " a", "Straße", "naïve", "<|endoftext|>", "<s>", "don't", "x=1;", "\n\n", "    ", "\t", "漢字", "🙂", "12345", "▁", "́", "\x00"]
    texts = {i: " ".join(rng.choices(words[:14], k=rng.randint(1, 60))) for i in range(40)}
    texts |= {100: None, 101: "", 102: " ", 103: "a ▁ b", 104: "\x00 zero", 105: "ab" * 5000, 106: " " * 3000, 107: texts[0], 108: texts[0], 109: "é́"}
    rows = [(key, text, "x", 1) for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block int").repartition(3)
    found = {row["doc_id"]: row.asDict() for row in ta.token_links(docs, folder).collect()}
    assert len(found) == len(texts)
    for expected in direct(texts, folder):
        assert found[expected["doc_id"]] == expected
    assert ta.token_links(docs.limit(0), folder).count() == 0
    assert ta.token_links(docs.where("doc_id = 100"), folder).collect()[0]["n_links"] == 0


def test_every_character_is_split_alike(folder):
    """The fast byte-level encoder and the tokenizer's own library agree beside every character."""
    pair = ta.tokenizers(*(os.path.join(folder, name) for name in (ta.BYTE_BPE_FILE, ta.PIECE_BPE_FILE)))
    tokenizer = Tokenizer.from_file(os.path.join(folder, ta.BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    differ = []
    for start in range(0, 0x110000, 64):
        text = " ".join(f"a{chr(c)}1{chr(c)}! {chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        if text and pair.first.encode_ordinary(text) != tokenizer.encode(text, add_special_tokens=False).ids:
            differ.append(hex(start))
    assert not differ
