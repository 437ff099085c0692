"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. The same shingles are kept in
every document, so sketches of documents of very different length stay comparable: shared over all hashes
estimates their likeness, shared over the smaller document's hashes how much of it the larger one contains.
The sketch of two documents together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_BITS = 2  # one hash in 2**2 is kept


def words(text: Column) -> Column:
    """The words of a text, runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def below_threshold(shingle: Column) -> Column:
    return F.shiftrightunsigned(shingle, 64 - KEPT_BITS) == 0


def sketch(word_list: str) -> Column:
    """The sorted sketch of a column of words, over all its runs of five words.

    Fewer than five words are one shingle. Where no hash lies below the threshold, as in short texts, the lowest one
    is kept, so that only a text without words has an empty sketch. Equal texts have equal sketches. Keep the words in
    a column of their own: Spark would split the text anew for each shingle otherwise.
    """
    last = F.greatest(F.size(word_list) - SHINGLE_WORDS + 1, F.lit(1))
    shingles = F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(word_list, at, SHINGLE_WORDS)))
    by_value = lambda x: F.shiftrightunsigned(x, 1)
    lowest = lambda all_: F.array(F.aggregate(all_, F.element_at(all_, 1), lambda a, b: F.when(by_value(b) < by_value(a), b).otherwise(a)))
    kept = lambda all_: F.filter(all_, below_threshold)
    pick = lambda all_: F.when(F.size(kept(all_)) > 0, F.array_sort(F.array_distinct(kept(all_)))).otherwise(lowest(all_))
    # The one-element array gives the hashes a name, so that they are computed once.
    return F.when(F.size(word_list) == 0, F.array().cast("array<bigint>")).otherwise(F.element_at(F.transform(F.array(shingles), pick), 1))


def merge(one: Column, other: Column) -> Column:
    """The sketch of two documents together."""
    both = F.array_union(one, other)
    kept = F.filter(both, below_threshold)
    return F.array_sort(F.when(F.size(kept) > 0, kept).otherwise(F.slice(F.array_sort(both), 1, 1)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two documents, 0 to 1; two documents without words are equal."""
    together = F.size(F.array_union(one, other))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / together)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too, 0 to 1; 1 for a part without words."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(hashes: Column) -> Column:
    """A sketch written as its hashes, joined by commas."""
    return F.concat_ws(",", hashes.cast("array<string>"))
