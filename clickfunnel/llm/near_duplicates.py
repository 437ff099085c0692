"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

Documents with equal text are one text from the start. Each text gets a MinHash sketch, and texts that agree on
a band of hash values become candidates. Their sketches are compared a few values at a time; as soon as the
probability that a pair still reaches the threshold falls below a tolerance, it is dropped. The pairs that
remain connect texts into candidate groups, in which every pair is verified exactly on whole shingle sets.

A bucket or group of any size is cut into blocks, and pairs of blocks are tasks of their own. Pairs live only
inside a task: what leaves it is one row a text, with its number of links and the smallest text that it is
connected with. So copies and near copies never become rows for all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.graph import components, local_labels
from clickfunnel.llm.words import shingle_hashes, word_hashes
from clickfunnel.plans.storage import stage_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 32, 6  # a pair at the threshold shares a band in all but 6 of 100,000 cases
VALUES = BANDS * BAND_VALUES
STEP = 32  # sketch values that are compared between two looks at the posterior
TOLERANCE = 1e-4
BLOCK_TEXTS = 256
BLOCK_CHARACTERS = 8_000_000

_multipliers = np.random.Generator(np.random.PCG64(3)).integers(0, 2**63, (VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The lowest of the shingles' hashes under each hash function."""
    lowest = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024] * _multipliers
        np.minimum(lowest, (part ^ (part >> np.uint64(32))).min(axis=1), out=lowest)
    return lowest


@cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """After 1, 2, ... steps, how many of the values compared must agree for a pair to stay.

    Similarity has a uniform prior. Sketches keep one byte of each value, so unequal values agree once in 256.
    """
    similarity = np.linspace(0, 1, 2001)
    agree = np.clip(similarity + (1 - similarity) / 256, 1e-12, 1 - 1e-12)
    least = []
    for compared in range(STEP, VALUES + 1, STEP):
        matches = np.arange(compared + 1)[:, None]
        log = matches * np.log(agree) + (compared - matches) * np.log(1 - agree)
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        reaches = posterior[:, similarity >= threshold].sum(axis=1) / posterior.sum(axis=1)
        least.append(int(np.argmax(reaches >= TOLERANCE)))
    return tuple(least)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["id"], batch["text"], strict=True):
            shingles = shingle_hashes(word_hashes(text), SHINGLE_WORDS)
            if len(shingles):
                values = minhash(shingles)
                bands = shingle_hashes(values, BAND_VALUES)[::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64)
                rows.append((key, len(text), bands.view(np.int64), (values >> np.uint64(24)).astype(np.uint8).tobytes()))
        yield pd.DataFrame(rows, columns=["id", "characters", "bands", "sketch"])


def _in_cells(members: DataFrame, group: str) -> DataFrame:
    """Deals each group of ``members`` into blocks, and each pair of blocks (a block with itself too) into a ``cell``.

    Adds ``own``, the member's block, and ``one``, the first block of the pair. Groups of one member are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n"), F.sum("characters").alias("characters")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("characters") / BLOCK_CHARACTERS)).cast("int")
    dealt = members.join(sizes.select(group, blocks.alias("blocks")), group).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one, two = F.least("own", "other"), F.greatest("own", "other")
    return dealt.withColumn("one", one).withColumn("cell", F.xxhash64(group, one, two)).withColumn("within", one == two)


def _likely_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges that connect what the sketches leave connected in each cell; rows must come cell by cell."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = batch["cell"].to_numpy() == batch["cell"].iloc[-1] if len(batch) else np.zeros(0, bool)
        rest = batch[last]
        yield _links_of(batch[~last])
    if rest is not None:
        yield _links_of(rest)


def _links_of(batch: pd.DataFrame) -> pd.DataFrame:
    cells, ids = batch["cell"].to_numpy(), batch["id"].to_numpy()
    sketches = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(len(batch), VALUES)
    least = least_matches(THRESHOLD)
    left, right = [], []
    for apart in range(1, len(batch)):
        one = np.flatnonzero(cells[:-apart] == cells[apart:])
        if not len(one):
            break
        matches = np.zeros(len(one), np.int64)
        for step, needed in enumerate(least):
            values = slice(step * STEP, (step + 1) * STEP)
            matches += (sketches[one, values] == sketches[one + apart, values]).sum(axis=1)
            one, matches = one[matches >= needed], matches[matches >= needed]
        left.append(one)
        right.append(one + apart)
    if not left:
        return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
    labels = local_labels(len(batch), np.concatenate(left), np.concatenate(right))
    linked = labels != np.arange(len(batch))
    return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of ``sets`` shares."""
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    several = times[column] > 1
    row, column = row[several], (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(sets), width), np.float32)
        held[row[low:high], column[low:high] - at] = 1
        shared += held @ held.T
    return shared


def _verified(cell: pd.DataFrame) -> pd.DataFrame:
    """Each text's exact links in one cell, and the smallest text that they connect it with there."""
    cell = cell.sort_values("id", ignore_index=True)
    sets = [np.unique(shingle_hashes(word_hashes(text), SHINGLE_WORDS)) for text in cell["text"]]
    sizes = np.array([len(x) for x in sets])
    shared = shared_counts(sets)
    similar = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(similar, False)
    if not cell["within"].iloc[0]:
        first = (cell["own"] == cell["one"]).to_numpy()
        similar &= first[:, None] != first[None, :]
    labels = local_labels(len(cell), *np.nonzero(similar))
    return pd.DataFrame({"id": cell["id"], "links": similar.sum(axis=1), "low": cell["id"].to_numpy()[labels]})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: ``key, class_id, copy_of, n_links``.

    ``class_id`` is the smallest key among the documents that links connect it with, ``copy_of`` the smallest key with
    the same text, ``n_links`` the number of different texts whose shingle sets of five words have a Jaccard similarity
    of 0.8 or more with its own. A text of fewer than five words is one shingle. Null is the empty text; empty and blank
    texts link with nothing, but equal ones are copies. ``key`` is an integer, unique and not null.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    named = docs.select("id", F.xxhash64("text").alias("text_1"), F.xxhash64(F.lit(1), "text").alias("text_2"))
    named = stage_table(named, "text-names")
    texts = named.groupBy("text_1", "text_2").agg(F.min("id").alias("copy_of"))
    sketches = stage_table(docs.mapInPandas(_sketches, "id long, characters long, bands array<long>, sketch binary"), "sketches")
    sketches = sketches.join(texts.select(F.col("copy_of").alias("id")), "id", "left_semi")

    banded = sketches.select("id", "characters", F.explode("bands").alias("band"))
    cells = _in_cells(banded, "band").select("cell", "id").join(sketches.select("id", "sketch"), "id")
    likely = cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(_likely_links, "a long, b long")
    groups = components(likely).withColumnRenamed("node", "id")

    members = docs.join(groups, "id").select("id", "text", "component", F.length("text").alias("characters"))
    members = stage_table(members, "candidate-groups")
    cells = _in_cells(members, "component").select("cell", "id", "text", "own", "one", "within")
    verified = stage_table(cells.groupBy("cell").applyInPandas(_verified, "id long, links long, low long"), "links")
    links = verified.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(verified.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    found = texts.join(links.join(classes, "id", "left").withColumnRenamed("id", "copy_of"), "copy_of", "left")
    return named.join(found, ["text_1", "text_2"]).select(
        F.col("id").alias(key), F.coalesce("component", "copy_of").alias("class_id"), "copy_of", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
