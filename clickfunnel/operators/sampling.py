"""Sampling with replacement and class rebalancing.

Spark's ``sample(withReplacement=True)`` draws per partition, so its result
depends on how the input happens to be split. ``sample_with_replacement`` with
key columns instead draws each row's number of copies from a hash of the seed
and the row's key: the same rows come out however the table is partitioned,
on any cluster size, and re-running a lost task reproduces its rows exactly.

The copy count is Poisson(fraction): the hash gives a uniform number ``u`` and
the count is the number of Poisson CDF thresholds below ``u`` (inverse
transform sampling). The thresholds are a literal array computed once on the
driver from the fraction alone, so everything runs as native expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 1234567
_UNIFORM_BITS = 53


def poisson_cdf_thresholds(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(N <= k) for k = 0, 1, ... until 1 - tail."""
    if mean < 0:
        raise ValueError("the sampling fraction must be >= 0")
    if mean == 0:
        return [1.0]
    thresholds = []
    log_p = -mean
    cdf = 0.0
    k = 0
    limit = mean + 12 * math.sqrt(mean) + 30
    while k <= limit:
        cdf += math.exp(log_p)
        thresholds.append(min(cdf, 1.0))
        if cdf >= 1.0 - tail:
            break
        k += 1
        log_p += math.log(mean) - math.log(k)
    return thresholds


def keyed_uniform(seed: int, key: Sequence[str]) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the seed and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return (F.shiftrightunsigned(h, 64 - _UNIFORM_BITS).cast("double")) / F.lit(float(2**_UNIFORM_BITS))


def poisson_copies(fraction: float, seed: int, key: Sequence[str]) -> Column:
    thresholds = F.array(*[F.lit(t) for t in poisson_cdf_thresholds(fraction)])
    u = keyed_uniform(seed, key)
    return F.size(F.filter(thresholds, lambda c: c <= u))


def sample_with_replacement(
    rows: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = ("day", "guid"),
) -> DataFrame:
    """Each input row repeated an independent Poisson(``fraction``) number of times.

    ``key`` must identify a row (the visitor key for feature tables). With
    ``key=None`` Spark's own partition-wise sampler is used instead, which is
    reproducible only on the same layout.
    """
    if key is None:
        return rows.sample(withReplacement=True, fraction=fraction, seed=seed)
    copies = poisson_copies(fraction, seed, key)
    counted = rows.withColumn("_copies", copies).where(F.col("_copies") > 0)
    return counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).drop(
        "_copies", "_copy"
    )


def filter_buyers(features: DataFrame) -> DataFrame:
    return features.where(F.col("label") == 1.0)


def rebalance_classes(
    features: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = ("day", "guid"),
) -> DataFrame:
    """A with-replacement sample of all rows plus every buyer once more (UNION ALL).

    A buyer appears 1 + Poisson(fraction) times, a non-buyer Poisson(fraction)
    times; fraction 0 returns exactly the buyers.
    """
    return sample_with_replacement(features, fraction, seed, key).unionByName(filter_buyers(features))
