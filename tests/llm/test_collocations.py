"""Collocations against a direct count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickfunnel.llm import collocations


def direct(rows, top):
    """Every phrase of up to three words counted, scored and compared."""
    counts, sizes = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            longer = [b for other, b in f.items() if b >= 10 and len(phrase) == 2 and len(other) == 3 and phrase in (other[:2], other[1:])]
            if all(100 * b < 50 * a for b in longer):
                kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["The", "the", "of", "é", "É", "漢字", "new", "york", "city", "a1", "-", "~", "İx", "\x00", "\xa0", "x", "x"]
    phrases = ["new York city", "san\tfrancisco bay", "x x x x", "of the  end", "hall, of"]
    rows = []
    for i in range(400):
        parts = rng.choices(words, k=rng.randint(0, 40)) + rng.choices(phrases, k=rng.randint(0, 6))
        rng.shuffle(parts)
        rows.append((i, rng.choice(["aa", "aa", "bb", None]), rng.choice([" ", " ", " ", ". "]).join(parts)))
    return [*rows, (900, "aa", None), (901, "bb", ""), (902, "cc", "only one"), (903, "dd", " . "), (904, "und", "the of the of")]


@pytest.mark.parametrize("top", [3, 25, 2000])
def test_collocations_equal_a_direct_count(spark, rows, top):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, lang string, text string, phrase string, score int")
    assert sorted(map(tuple, collocations.collocations(docs, top=top).collect())) == direct(rows, top)


def test_full_slots_lose_nothing(spark, rows):
    """With few slots, phrases share them, which must not change the result."""
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, top=10, slots=5).collect())) == direct(rows, 10)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 10**15 + 7, 10**15 + 9, 3 * 10**15 + 1
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations.score(row["a"], row["l"], row["r"])).first()[0] == 10**6 * a * a // (left * right)
