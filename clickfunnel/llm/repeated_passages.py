"""Remove long passages that an earlier document has word for word.

The windows of 50 consecutive words of all documents are the edges of a De Bruijn graph: each leads from its
first 49 words to its last 49. Where many documents hold the same passage, the same edges follow each other
without a branch. Such paths are compacted before anything is counted: consecutive windows that have the same
lowest 18-word hash, their anchor, form one path of about 17 windows, and equal text gives equal anchors and
paths at any position. An anchor with a single path has no branch; one row decides for all its windows. Only
where an anchor's paths differ, next to an edit or at the end of a passage, is each distinct path opened into its
windows once, from the text of one document that has it.

Equality rests on two 64-bit hashes, of the anchor and of the path or window, which build on the same hashes of
words; the words themselves aren't compared. The positions of all repeated windows then go back to their documents,
which give up the words these cover.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm.words import run_hashes, word_hashes
from clickfunnel.plans.storage import stage_table

WINDOW = 50
ANCHOR_WORDS = 18
PATH_WINDOWS = WINDOW - ANCHOR_WORDS + 1  # the most windows that one anchor can be the lowest of
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compact_paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, path hash, first window and number of windows of each path through a document's windows."""
    count = len(words) - WINDOW + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    starts = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = run_hashes(words, starts, starts + ANCHOR_WORDS)
    lowest = sliding_window_view(anchors, PATH_WINDOWS).argmin(axis=1) + np.arange(count)
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    windows = np.diff(first, append=count)
    paths = run_hashes(words, first, first + windows - 1 + WINDOW)
    return anchors[lowest[first]].view(np.int64), paths.view(np.int64), first, windows


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["id", "anchor", "path", "start", "windows"]
    for batch in batches:
        found = [(key, *compact_paths(word_hashes(text))) for key, text in zip(batch["id"], batch["text"], strict=True)]
        found = [(np.full(len(x[0]), key), *x) for key, *x in found if len(x[0])]
        yield pd.DataFrame({name: np.concatenate([row[i] for row in found]) if found else [] for i, name in enumerate(names)}).astype("int64")


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Opens the listed paths of each document: one row for each window, with its hash and place in the path."""
    for batch in batches:
        rows = []
        for key, text, paths in zip(batch["id"], batch["text"], batch["paths"], strict=True):
            words = word_hashes(text)
            for path in paths:
                place = np.arange(path["windows"])
                starts = path["start"] + place
                rows.append(pd.DataFrame({"id": key, "anchor": path["anchor"], "path": path["path"], "place": place, "window": run_hashes(words, starts, starts + WINDOW).view(np.int64)}))
        yield pd.concat(rows) if rows else pd.DataFrame({"id": [], "anchor": [], "path": [], "place": [], "window": []}, dtype="int64")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document of ``docs (id, text)`` its windows that also start in a document with a smaller id: ``id, marks``.

    A mark is one number for each path: the path's first word, followed by a bit for each window from there on.
    Documents without such a window have no row.
    """
    paths = stage_table(docs.mapInPandas(_paths, "id long, anchor long, path long, start int, windows int"), "paths")
    anchors = paths.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = stage_table(paths.join(anchors.where("low < high").select("anchor"), "anchor"), "shared-paths")

    distinct = shared.groupBy("anchor", "path").agg(F.min(F.struct("id", "start", "windows")).alias("first"))
    distinct = distinct.join(distinct.groupBy("anchor").agg((F.count("*") > 1).alias("branches")), "anchor")
    plain = distinct.where("not branches").select("anchor", "path", F.array_repeat("first.id", F.col("first.windows")).alias("owners"))
    branching = distinct.where("branches").select("first.*", "anchor", "path")
    by_doc = branching.groupBy("id").agg(F.collect_list(F.struct("anchor", "path", "start", "windows")).alias("paths"))
    opened = docs.join(by_doc, "id").select("id", "text", "paths").mapInPandas(_windows, "id long, anchor long, path long, place int, window long")
    owners = opened.groupBy("anchor", "window").agg(F.min("id").alias("owner"))
    by_path = opened.drop("id").join(owners, ["anchor", "window"]).groupBy("anchor", "path").agg(F.array_sort(F.collect_list(F.struct("place", "owner"))).alias("places"))
    decided = plain.union(by_path.select("anchor", "path", F.col("places.owner")))

    bits = F.transform("owners", lambda owner, place: F.when(owner < F.col("id"), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(0))
    mark = F.shiftleft(F.col("start").cast("long"), PATH_WINDOWS) + F.aggregate(bits, F.lit(0).cast("long"), lambda total, bit: total + bit)
    covered = shared.join(decided, ["anchor", "path"]).where(F.array_min("owners") < F.col("id")).select("id", mark.alias("mark"))
    return covered.groupBy("id").agg(F.collect_list("mark").alias("marks"))


def marked_windows(marks: np.ndarray) -> np.ndarray:
    """First words of the windows that ``marks`` name."""
    mark, place = np.nonzero(marks[:, None] >> np.arange(PATH_WINDOWS) & 1)
    return (marks[mark] >> PATH_WINDOWS) + place


def remaining_text(text: str | None, starts: np.ndarray | None) -> tuple[int, int, str]:
    """Number of words, how many of them the windows at ``starts`` cover, and the others joined by one space."""
    words = WORD.findall(text or "")
    if starts is None or not len(starts):
        return len(words), 0, " ".join(words)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(np.asarray(starts) + WINDOW, minlength=len(words) + 1)
    covered = np.cumsum(edges)[: len(words)] > 0
    return len(words), int(covered.sum()), " ".join(word for word, gone in zip(words, covered, strict=True) if not gone)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """``key, n_words, n_removed`` and the text that is left: words joined by one space, as ``text``, or only their
    SHA-256 as ``kept_sha256`` if ``digest`` is set.

    A word goes if it lies in a window of 50 words that also starts in a document with a smaller key. Windows are judged
    on the input, so a passage stays in the first document that has it, and repeats within one document stay. Null and
    short texts lose nothing. ``key`` is an integer, unique and not null.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    result = "kept_sha256" if digest else "text"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, whole, marks in zip(batch["id"], batch["text"], batch["marks"], strict=True):
                words, removed, kept = remaining_text(whole, None if marks is None else marked_windows(marks))
                rows.append((name, words, removed, hashlib.sha256(kept.encode("utf-8", "surrogatepass")).hexdigest() if digest else kept))
            yield pd.DataFrame(rows, columns=[key, "n_words", "n_removed", result])

    joined = docs.join(repeated_windows(docs), "id", "left")
    return joined.select("id", "text", "marks").mapInPandas(cut, f"`{key}` long, n_words long, n_removed long, {result} string")


def unrepeated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have, as word counts and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), digest=True)
