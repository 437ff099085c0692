"""Find the most closely tied word sequences of each language by best-first growth.

Phrases grow word by word, from prefixes whose counts are known. A phrase is at most as frequent as its prefix, so the count of a
prefix bounds the score of everything that can grow from it; the count of the last two words bounds it likewise. The prefixes
with the highest bounds are grown first, as many as reach a score that the two-word phrases suggest. Once enough phrases of a language survive
above that score, nothing below can enter its list, ties included. Until then the frontier is widened.

The words that documents are grown by are counted where the text is. A table of a fixed number of slots tells tasks which prefixes lie
in the frontier. Two prefixes may share a slot, which counts a phrase too many but loses none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.llm.words import mix
from clickfunnel.plans.storage import stage_table

LEAST = 10  # occurrences of a phrase
TOP = 2000
INSIDE_SHARE = 50  # percent of a phrase's occurrences that lie in one longer phrase and so make it a part of that
SLOTS = 1 << 23
FREQUENT, PREFIX, SUFFIX, LISTED = 1, 2, 4, 8  # what a slot says about the two words that fall into it
CHUNK_BYTES, PART_BYTES = 1_000_000, 2_000_000
TOKEN = re.compile(rb"[.,;:!?\x0A-\x0D]+|[^\x20\x09.,;:!?\x0A-\x0D]+")
PIECE_ENDS = tuple(bytes([c]) for c in b".,;:!?\n\v\f\r")
COUNTS = "lang string, phrase string, times long"


class Words:
    """The texts of one language, in UTF-8, as word numbers; -1 stands between pieces."""

    def __init__(self, texts: pd.Series):
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        parts = []
        for _, chunk in texts.groupby(texts.map(len).cumsum() // CHUNK_BYTES):
            raw = b"\n".join([*chunk, b""]).lower()  # lower-cases A to Z alone
            parts.append(np.fromiter(map(numbers.__getitem__, TOKEN.findall(raw)), np.int64))
        numbers.default_factory = None  # it refers to the dictionary, which would outlive its use
        self.written = list(numbers)
        is_word = np.array([not word.startswith(PIECE_ENDS) for word in self.written], bool)
        codes = np.concatenate(parts)
        self.codes = np.where(is_word[codes], codes, -1)
        self.text = np.array([word.decode() for word in self.written], object)

    def counted(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The different phrases of ``length`` words at ``starts``, and how often each stands there."""
        keys = self.codes[starts]
        for place in range(1, length):
            if place > 1:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << 32 | self.codes[starts + place]
        _, first, times = np.unique(keys, return_index=True, return_counts=True)
        phrases = self.text[self.codes[starts[first]]]
        for place in range(1, length):
            phrases = phrases + " " + self.text[self.codes[starts[first] + place]]
        return phrases, times

    def runs(self, length: int) -> np.ndarray:
        """Where ``length`` words follow each other within a piece."""
        whole = self.codes >= 0
        found = whole[: max(0, len(whole) - length + 1)]
        for place in range(1, length):
            found = found & whole[place : len(whole) - length + 1 + place]
        return np.flatnonzero(found)


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _slots(lang: str, first: np.ndarray, second: np.ndarray, slots: int) -> np.ndarray:
    """Which of ``slots`` each two words fall into, given their hashes."""
    return (mix(mix(first + np.uint64(xxhash.xxh3_64_intdigest(lang))) + second) % np.uint64(slots)).astype(np.int64)


def _by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The texts of each language in parts of bounded size, so that what a task holds doesn't follow the size of its batches."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, part in texts.groupby(texts.map(len).cumsum() // PART_BYTES):
                yield lang, Words(part)


def _short_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of one and two words; the empty phrase stands for the number of all words."""
    for lang, words in _by_language(batches):
        for length in (1, 2):
            phrases, times = words.counted(words.runs(length), length)
            yield pd.DataFrame({"lang": lang, "phrase": phrases, "times": times})
        yield pd.DataFrame({"lang": [lang], "phrase": [""], "times": [len(words.runs(1))]})


def score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a*a / (left*right), rounded down, exact for counts up to 10**16."""
    wide = [count.cast("decimal(19,0)") for count in (a, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000), wide[1] * wide[2])


def _grown(docs: DataFrame, frontier: DataFrame, slots: int) -> DataFrame:
    """Three-word phrases that grow from the ``frontier``, with their counts."""

    def in_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                first, second = zip(*(phrase.encode().split(b" ") for phrase in rows["phrase"]), strict=True)
                yield pd.DataFrame({"slot": _slots(lang, _hashes(first), _hashes(second), slots), "marks": rows["marks"].to_numpy()})

    found = frontier.mapInPandas(in_slots, "slot long, marks int").groupBy("slot").agg(F.bit_or("marks").alias("marks"))
    found = found.toArrow()  # at most one row a slot
    table = np.zeros(slots, np.uint8)
    table[found["slot"].to_numpy()] = found["marks"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _by_language(batches):
            starts, hashes = words.runs(3), _hashes(words.written)
            one, two, three = (hashes[words.codes[starts + place]] for place in range(3))
            before, after = shared.value[_slots(lang, one, two, slots)], shared.value[_slots(lang, two, three, slots)]
            wanted = (before & PREFIX > 0) & (after & SUFFIX > 0) | ((before | after) & LISTED > 0)
            phrases, times = words.counted(starts[wanted & (before & after & FREQUENT > 0)], 3)
            yield pd.DataFrame({"lang": lang, "phrase": phrases, "times": times})

    return docs.mapInPandas(grow, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("a")).where(F.col("a") >= LEAST)


def _with_counts(phrases: DataFrame, known: DataFrame, **parts: Column) -> DataFrame:
    """Adds the count of each of the ``parts`` of a phrase."""
    for name, part in parts.items():
        phrases = phrases.withColumn("_part", part).join(known.select("lang", F.col("phrase").alias("_part"), F.col("times").alias(name)), ["lang", "_part"]).drop("_part")
    return phrases


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", top: int = TOP, slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A to Z) and phrases lie between punctuation marks and line ends. ``a`` is a phrase's number of
    occurrences, at least 10; ``l`` and ``r`` are those of its parts where it is cut so that the ``score``, millionths of
    a*a / (l*r), is lowest, and ``n`` is the number of all words of the language. A phrase is left out if half of its occurrences or more lie
    in one longer phrase. Equal scores go by ``a``, then by phrase. Null texts are empty; documents without a language are ``und``.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text is not null")
    counts = docs.mapInPandas(_short_phrases, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    known = stage_table(counts.where((F.col("times") >= LEAST) | (F.col("phrase") == "")), "phrase-counts")
    first, *_, last = parts = [F.element_at(F.split("phrase", " "), place) for place in (1, 2, -1)]
    two = known.where(F.col("phrase").contains(" ")).withColumnRenamed("times", "a")
    two = _with_counts(two, known, l=first, r=last).withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    two = stage_table(two, "two-words")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")

    reach = top
    while True:
        ranked = two.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= reach)
        level = F.when(F.max("place") == reach, F.min("score")).otherwise(0)  # at 0 the whole frontier is grown
        levels = stage_table(ranked.groupBy("lang").agg(level.alias("level")), "levels")
        bounded = two.join(levels, "lang")
        bounds = {PREFIX: score(F.col("a"), F.col("a"), F.col("l")), SUFFIX: score(F.col("a"), F.col("a"), F.col("r")), LISTED: F.col("score")}
        marks = sum((F.when(bound >= F.col("level"), mark).otherwise(0) for mark, bound in bounds.items()), F.lit(FREQUENT))
        three = stage_table(_grown(docs, bounded.select("lang", "phrase", marks.alias("marks")), slots), "three-words")

        heads, tails = F.concat_ws(" ", *parts[:2]), F.concat_ws(" ", *parts[1:])
        longer = three.select("lang", F.explode(F.array(heads, tails)).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        whole = bounded.where("score >= level").join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {INSIDE_SHARE} * a")
        cuts = _with_counts(three, known, one=first, rest=tails, start=heads, end=last)
        cuts = cuts.withColumn("early", score(F.col("a"), F.col("one"), F.col("rest"))).withColumn("late", score(F.col("a"), F.col("start"), F.col("end")))
        cuts = cuts.selectExpr("lang", "phrase", "a", "if(late < early, start, one) as l", "if(late < early, end, rest) as r", "least(early, late) as score")
        found = stage_table(whole.drop("level", "longer").unionByName(cuts.join(levels, "lang").where("score >= level").drop("level")), "survivors")
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        if levels.join(enough, "lang", "left").where(f"level > 0 and coalesce(found, 0) < {top}").isEmpty():
            break
        reach *= 4

    sizes = known.where("phrase = ''").select("lang", F.col("times").alias("n"))
    listed = found.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    return listed.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most closely tied phrases of each language of the stored documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
