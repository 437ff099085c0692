"""Exact top-k inner-product search over quantised vectors, by impact-ordered score-at-a-time blocks.

Components become integers, and each integer is split into parts of descending impact (its high bits
first). A block of vectors stores one posting segment per part. A block of queries adds up the
segments from the highest impact down. After each one, every vector's final score is known within
bounds; when no more vectors can reach a query's k-th best lower bound than the few worth rescoring,
the remaining segments are skipped and just those vectors are scored exactly. Nothing is left out
without that proof.

Queries and vectors are dealt into blocks of bounded size, each pair of blocks is one group, and only
k rows per query and group leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEGMENT_BITS = (5, 3, 0)  # low bits that are still missing after each segment


def quantise(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Rows ``(id, codes)`` with ``codes = floor(scale * x)``; vectors that are null, or hold a null or
    non-finite component, are left out."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("codes"),
    )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Yields ``(query id, vector ids, exact scores)`` of each query's k best vectors but itself."""
    exact = np.float64
    left = vectors.astype(np.int64)
    scores = np.zeros((len(queries), len(vectors)), exact)
    above = np.maximum(queries, 0).sum(axis=1).astype(exact)
    below = np.minimum(queries, 0).sum(axis=1).astype(exact)
    own = query_ids[:, None] == ids[None, :]
    open_rows = np.arange(len(queries))
    for bits in SEGMENT_BITS:
        segment = (left >> bits) << bits
        left = left - segment
        scores[open_rows] += queries[open_rows].astype(exact) @ segment.T.astype(exact)
        # What is missing of each component lies between 0 and 2**bits - 1.
        missing = (1 << bits) - 1
        still_open = []
        for row in open_rows:
            partial = np.where(own[row], -np.inf, scores[row])
            if len(ids) > k:
                reach = np.partition(partial, len(ids) - k)[len(ids) - k] + missing * below[row]
            else:
                reach = -np.inf
            members = np.flatnonzero((partial + missing * above[row] >= reach) & ~own[row])
            if bits and len(members) > 8 * k:
                still_open.append(row)
                continue
            final = vectors[members].astype(np.int64) @ queries[row].astype(np.int64)
            top = _best(final, ids[members], k)
            yield int(query_ids[row]), ids[members][top], final[top]
        open_rows = np.array(still_open, int)
        if not len(open_rows):
            return


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    query_block: int = 2048,
    vector_block: int = 8192,
) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product: ``query_id, rank, vec_id, score``.

    Both inputs have columns ``(id, codes)`` with unique ids and codes of one length; a vector of another
    length than the query's block is not comparable and is skipped. A query never finds its own id. Fewer
    than ``k`` other vectors give fewer rows; an empty input gives none.
    """
    query_blocks = max(1, math.ceil(queries.count() / query_block))
    vector_blocks = max(1, math.ceil(vectors.count() / vector_block))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = queries.select("id", "codes", F.lit(True).alias("asks"), own(query_blocks).alias("q"), every(vector_blocks).alias("v")).union(
        vectors.select("id", "codes", F.lit(False).alias("asks"), every(query_blocks).alias("q"), own(vector_blocks).alias("v"))
    )

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in cell.groupby(cell["codes"].str.len()):
            ask, stored = same[same["asks"]], same[~same["asks"]]
            if len(ask) and len(stored):
                for query, members, scores in search_block(
                    np.stack(ask["codes"].to_numpy()), ask["id"].to_numpy(), np.stack(stored["codes"].to_numpy()), stored["id"].to_numpy(), k
                ):
                    found.append(pd.DataFrame({"query_id": query, "vec_id": members, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = dealt.groupBy("q", "v").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = quantise(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
