"""Align the tokens of two tokenizers and count which of them stand for the same text.

Both tokenizers cut the same bytes, so the byte offsets where their tokens end are two sorted lists, and an offset in both
ends a group of tokens that cover the same text. The lists are merged along their merge path: binary searches on its
diagonals cut the merge into pieces of equal work, which advance independently and number the groups that they see from
zero; adding up the groups of the pieces before stitches groups that lie across two pieces together.

Every two tokens of a group are linked. How many documents link a pair of ids is counted per block of documents first. Each
block then asks for the counts of its own pairs only, so no table of pairs has to fit a machine, and a pair that
every document holds has one row a block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.plans.storage import stage_table

BYTE_BPE_FILE, PIECE_BPE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how the byte-level tokenizer splits words
PIECE_WORK = 64  # tokens that one piece of a merge takes
CHUNK_CHARACTERS, BLOCK_CHARACTERS = 1_000_000, 8_000_000
ALIGNED = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def byte_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        with open(byte_bpe, encoding="utf-8") as file:
            described = json.load(file)
        special, values = {token["content"] for token in described["added_tokens"]}, byte_characters()
        ranks = {bytes(values[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]
        written = [[f"{i}{end}" for i in range(len(table))] for table, ends in ((self.first_bytes, ",|"), (self.second_bytes, ",;")) for end in ends]
        self.written = np.array([text for part in written for text in part], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Token ids of a space and ``text``; none if either tokenizer's tokens don't spell exactly that."""
        if not text:
            return [], []
        whole, first, second = (" " + text).encode(), self.first.encode_ordinary(" " + text), self.second.encode(text)
        same = b"".join(map(self.first_bytes.__getitem__, first)) == whole == b"".join(map(self.second_bytes.__getitem__, second))
        return (first, second) if same else ([], [])


@cache
def tokenizers(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_bpe)


def merged_groups(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending token ends ``a`` and ``b`` the number of its group; an end in both closes a group."""
    far = np.iinfo(np.int64).max
    a_ends = np.append(a, far)
    b_ends = np.append(b, np.full(-(len(a) + len(b)) % work, far - 1))  # fills the last piece
    diagonal = np.arange(0, len(a) + len(b_ends), work)
    low, high = np.maximum(0, diagonal - len(b_ends)), np.minimum(diagonal, len(a))
    while (low < high).any():  # how many ends of a lie before each diagonal, where equal ends take a first
        middle = (low + high) // 2
        before = (low < high) & (a_ends[middle] <= b_ends[np.clip(diagonal - middle - 1, 0, len(b_ends) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(before, high, middle)

    i, j, seen = low, diagonal - low, np.zeros(len(diagonal), np.int64)
    a_groups, b_groups = np.zeros(len(a), np.int64), np.zeros(len(b_ends), np.int64)
    for _ in range(work):  # all pieces take a step
        ends = b_ends[np.minimum(j, len(b_ends) - 1)]
        from_a = (a_ends[i] <= ends) | (j == len(b_ends))
        a_groups[i[from_a]], b_groups[j[~from_a]] = seen[from_a], seen[~from_a]
        seen = seen + (~from_a & (i > 0) & (a_ends[i - 1] == ends))
        i, j = i + from_a, j + ~from_a

    earlier = np.cumsum(seen) - seen
    a_groups += np.repeat(earlier, np.diff(low, append=len(a)))
    b_groups += np.repeat(earlier, np.diff(diagonal - low, append=len(b_ends)))
    return a_groups, b_groups[: len(b)]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _align(tokenizer: TokenizerPair, texts: list[str | None]) -> Iterator[tuple]:
    """For each text its counts of tokens, groups and links, the groups' digest, its linked pairs and how often it has each."""
    encoded = [tokenizer.encode(text) for text in texts]
    n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
    a, b = (np.fromiter((i for ids in encoded for i in ids[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
    a_groups, b_groups = merged_groups(np.cumsum(tokenizer.sizes[0][a]), np.cumsum(tokenizer.sizes[1][b]))
    in_a, in_b = np.bincount(a_groups), np.bincount(b_groups)

    # every token as text, ended by "," or at the end of its side by "|" or ";": groups follow each other, a before b
    written, at_a = np.zeros(len(a) + len(b), np.int64), np.arange(len(a)) + _starts(in_b)[a_groups]
    at_b = np.arange(len(b)) + np.cumsum(in_a)[b_groups]
    first, second = len(tokenizer.first_bytes), len(tokenizer.second_bytes)
    written[at_a] = a + first * (np.diff(a_groups, append=-1) != 0)
    written[at_b] = b + 2 * first + second * (np.diff(b_groups, append=-1) != 0)
    written = tokenizer.written[written].tolist()

    links = in_b[a_groups]  # each token of a meets all of b in its group
    left = np.repeat(np.arange(len(a)), links)
    right = np.arange(len(left)) - np.repeat(_starts(links), links) + _starts(in_b)[a_groups[left]]
    doc = np.repeat(np.arange(len(texts)), n_a)
    pairs, times = np.unique((doc[left] * first + a[left]) * second + b[right], return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * first * second)
    n_links = np.bincount(doc, links, len(texts)).astype(np.int64)
    n_groups = np.bincount(doc[np.diff(a_groups, append=-1) != 0], minlength=len(texts))
    ends = np.cumsum(n_a + n_b)
    for i, size in enumerate(n_a + n_b):
        digest = hashlib.sha256("".join(written[ends[i] - size : ends[i]])[:-1].encode()).hexdigest() if size else ""
        own = slice(bounds[i], bounds[i + 1])
        yield n_a[i], n_b[i], n_groups[i], n_links[i], digest, pairs[own] - i * first * second, times[own]


def align(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The alignment of each document of ``docs (id, text)``, by blocks of documents.

    A pair of ids is one number, the first id times the size of the second vocabulary plus the second id. Beside its documents
    each block has a row without ``id`` that holds its different pairs and how many of its documents have each.
    """
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    paths = [os.path.join(tokenizer_dir, name) for name in (BYTE_BPE_FILE, PIECE_BPE_FILE)]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizers(*paths)
        block, held, characters = None, [], 0
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).to_numpy().cumsum() // CHUNK_CHARACTERS
            for _, part in batch.groupby(sizes):
                block = int(part["id"].iloc[0]) if block is None else block
                rows = [(block, key, *found) for key, found in zip(part["id"], _align(tokenizer, part["text"].to_list()), strict=True)]
                held += [row[-2] for row in rows]
                characters += part["text"].str.len().sum()
                yield pd.DataFrame(rows, columns=names).astype({"id": "Int64"})
                if characters >= BLOCK_CHARACTERS:
                    yield summary(block, held)
                    block, held, characters = None, [], 0
        if held:
            yield summary(block, held)

    def summary(block: int, held: list[np.ndarray]) -> pd.DataFrame:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame([(block, None, 0, 0, 0, 0, "", pairs, times)], columns=names).astype({"id": "Int64"})

    return docs.mapInPandas(aligned, ALIGNED)


def _scored(documents: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Looks the links of a block's documents up in the counts of the block's pairs."""
    counts = counts.sort_values("pair")
    known, numbers, best = (counts[name].to_numpy() for name in ("pair", "docs", "best"))
    places = [np.searchsorted(known, pairs) for pairs in documents["pairs"]]
    documents["n_best"] = [int((times * best[at]).sum()) for at, times in zip(places, documents["times"], strict=True)]
    documents["count_sum"] = [int((times * numbers[at]).sum()) for at, times in zip(places, documents["times"], strict=True)]
    return documents.drop(columns=["block", "pairs", "times"])


def token_links(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_links`` counts the pairs of tokens that share a group, and a pair of ids counts for each document that has it linked.
    ``count_sum`` adds these counts up over the document's links; ``n_best`` is how many of them have the highest count of their
    first id, ties included. The digest is over the groups written as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that
    one of the tokenizers doesn't give back byte for byte, has no tokens: zeros and an empty digest. Special tokens in a text are
    plain text. ``key`` is an integer, unique and not null. Each machine reads both tokenizers from ``tokenizer_dir``.
    """
    aligned = stage_table(align(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), tokenizer_dir), "aligned")
    of_block = aligned.where("id is null").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("found"))
    of_block = of_block.select("block", F.col("found.pairs").alias("pair"), F.col("found.times").alias("times"))
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_BPE_FILE)).vocab_size()
    counts = stage_table(of_block.groupBy("pair").agg(F.sum("times").alias("docs")).withColumn("a", F.expr(f"pair div {second}")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    wanted = of_block.join(counts, "pair").select(F.col("block").alias("asking"), "pair", "docs", "best")

    fields = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    documents = aligned.where("id is not null").groupBy("block")
    found = documents.cogroup(wanted.groupBy("asking")).applyInPandas(_scored, fields)
    return found.select(F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers align in every document; their files lie in the folder that ``TOKENIZER_DIR`` names."""
    return token_links(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
