"""Find credentials in texts: named patterns, and strings too random to be language.

Three patterns find assignments, access keys and long hexadecimal runs. A battery of randomness tests then
looks at every other long run of key-like characters. The run's encoding is inferred (hexadecimal, base 32
or base 64) and gives each character a number; three tests compare those numbers with uniform draws: the
chi-squared statistic of the character counts, the number of runs above and below the middle, and the
correlation of neighbours. A run that fails any of them isn't random.

Short words can pass by luck. Each run therefore also gets the probability that text of its length, with the
letter frequencies of natural language, looks that even and stays within the encoding's alphabet. The
Benjamini-Hochberg rule, applied per encoding and length band over the different runs of the whole corpus, sets how
small this must be to keep false finds below a fixed share. Long ordinary runs, such as the words of an address,
so don't hide keys of another encoding, and copies of a text don't count again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length, in the order in which kinds are listed.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
_KEY = "[A-Za-z0-9+/_-]"
#: At least 20 characters, of which only the last may be padding. Rulers of "=" and names before a "=" aren't part of a key.
RANDOM_RUN = f"{_KEY}{{18}}(?:{_KEY}{{2,}}|{_KEY}=|==)={{0,6}}"
RANDOM_KIND = "random"
_BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Pattern, characters in order of value, the chance that two letters of natural language agree times the alphabet's size,
#: and the chances that a letter of natural language and a digit of a number are in the alphabet. Base 64 with both cases
#: and digits stands apart from words in one case.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 1.9, 0.32, 1.0),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 1.9, 0.32, 1.0),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 2.1, 1.0, 0.6),
    (r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", _BASE_64, 4.2, 1.0, 1.0),
    (r"", _BASE_64, 4.2, 1.0, 1.0),
)
LENGTH_BANDS = (32, 64)  # 20 to 31 characters, 32 to 63, and longer
CHANCE_STEPS = 10  # histogram bins for each factor of ten
BLOCK = 256  # matches handled together, so that the work for a text with thousands of them stays nearly linear


def _blocks(items: Column) -> Column:
    """``items`` cut into arrays of up to ``BLOCK``."""
    starts = lambda each: F.sequence(F.lit(0), F.greatest(F.size(each) - 1, F.lit(0)), F.lit(BLOCK))
    cut = lambda each: F.transform(starts(each), lambda start: F.slice(each, start + 1, BLOCK))
    return F.flatten(F.transform(F.array(items), cut))  # a lambda's argument is evaluated once, not for every block


def _scan(items: Column, first: Column, following: Callable[[Column, Column], Column], row: Callable[[Column, Column], Column], row_type: str) -> Column:
    """``row(state, item)`` for each item, where the state begins as ``first`` and ``following(state, item)`` comes after an item.

    Each step of an aggregate copies its whole state. Rows are therefore gathered by block, and blocks are only copied
    when another is full.
    """
    no_rows, no_blocks = F.array().cast(f"array<{row_type}>"), F.array().cast(f"array<array<{row_type}>>")

    def add(done: Column, item: Column) -> Column:
        return F.struct(following(done["state"], item).alias("state"), F.array_append(done["rows"], row(done["state"], item)).alias("rows"))

    def add_block(done: Column, block: Column) -> Column:
        full = F.aggregate(block, F.struct(done["state"].alias("state"), no_rows.alias("rows")), add)
        close = lambda one: F.struct(one["state"].alias("state"), F.array_append(done["blocks"], one["rows"]).alias("blocks"))
        return F.element_at(F.transform(F.array(full), close), 1)

    return F.aggregate(_blocks(items), F.struct(first.alias("state"), no_blocks.alias("blocks")), add_block, lambda done: F.flatten(done["blocks"]))


def matches(text: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)``, in characters, where ``group`` has ``least`` characters.

    What stands between the matches and the matches themselves add up to the positions.
    """
    found, gaps = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sized = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(group)) if group else found
    span_type = "struct<start:int,end:int,value:string,size:int>"

    def span(at: Column, match: Column) -> Column:
        start = at + F.length(match["gap"])
        return F.struct(start.alias("start"), (start + F.length(match["value"])).alias("end"), match["value"].alias("value"), F.length(match["sized"]).alias("size"))

    zipped = F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("value"), sized.alias("sized")), 1, F.size(found))
    spans = _scan(zipped, F.lit(0), lambda at, match: at + F.length(match["gap"]) + F.length(match["value"]), span, span_type)
    none = F.array().cast(f"array<{span_type}>")
    return F.when(F.col(text).rlike(pattern), F.filter(spans, lambda span: span["size"] >= least)).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to three digits near the middle."""
    return 1 / (1 + F.exp(z * 1.5976 + z * z * z * 0.07056))


def randomness(value: Column) -> Column:
    """``(random, chance, encoding)`` of a run: whether it passes all three tests at 1 in 1000, the chance that natural
    language of its length has counts as even within the alphabet, and the place of its encoding in ``ENCODINGS``."""

    def battery(encoding: int, alphabet: str, agreement: float, letters: float, digits: float) -> Column:
        size = len(alphabet)
        n = F.length(value)
        codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)) - 1)
        squares = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c)), F.lit(2)))
        chi = squares * size / n - n
        chi_z = (chi - (size - 1)) / (2 * (size - 1)) ** 0.5
        middle = (size - 1) / 2
        start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(1).alias("runs"), F.lit(0.0).alias("products"))
        step = lambda seen, code: F.struct(
            (code - middle).alias("last"),
            (seen["runs"] + F.coalesce(((code > middle) != (seen["last"] > 0)).cast("int"), F.lit(0))).alias("runs"),
            (seen["products"] + F.coalesce(seen["last"] * (code - middle), F.lit(0.0))).alias("products"),
        )
        walk = F.aggregate(codes, start, step)
        runs_z = lambda seen: (seen["runs"] - (n + 1) / 2) / F.sqrt((n - 1) / 4)
        serial_z = lambda seen: seen["products"] * 12 / ((size**2 - 1) * F.sqrt(n - 1))
        even = lambda seen: (chi_z < 3.3) & (F.abs(runs_z(seen)) < 3.3) & (F.abs(serial_z(seen)) < 3.3)
        extra = n * (agreement - 1)
        language_z = (size - 1 + extra - chi) / F.sqrt(2 * (size - 1 + 2 * extra))
        chance = _upper_tail(language_z)
        if letters < 1 or digits < 1:
            n_letters = F.length(F.translate(value, "0123456789", ""))
            chance = chance * F.pow(F.lit(letters), n_letters) * F.pow(F.lit(digits), n - n_letters)
        return F.struct(F.element_at(F.transform(F.array(walk), even), 1).alias("random"), chance.alias("chance"), F.lit(encoding).alias("encoding"))

    tested = None
    for encoding, (pattern, *traits) in enumerate(ENCODINGS):
        condition, result = value.rlike(pattern), battery(encoding, *traits)
        tested = F.when(condition, result) if tested is None else tested.when(condition, result)
    return tested


def random_runs(text: str) -> Column:
    """All long runs as ``(start, end, id, group, chance)``.

    ``chance`` is a bin of -log10, or -1 if the run fails a randomness test. ``group`` stands for encoding and length
    band; runs of one or two different characters, such as rulers, have none. Equal runs have the same ``id``.
    """
    characters = lambda run: F.translate(run["value"], "-_=", "+/")  # both base 64 alphabets, without padding
    judged = F.transform(matches(text, RANDOM_RUN), lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end"), characters(run).alias("value"), randomness(characters(run)).alias("test")))
    length = lambda run: run["end"] - run["start"]
    band = lambda run: sum(((length(run) >= edge).cast("int") for edge in LENGTH_BANDS), F.lit(0))
    group = lambda run: F.when(F.size(F.array_distinct(F.split(run["value"], ""))) > 2, run["test"]["encoding"] * (len(LENGTH_BANDS) + 1) + band(run))
    step = lambda run: F.floor(F.least(-F.log10(F.greatest(run["test"]["chance"], F.lit(1e-30))), F.lit(30.0)) * CHANCE_STEPS).cast("int")
    row = lambda run: F.struct(
        run["start"].alias("start"), run["end"].alias("end"), F.xxhash64(run["value"]).alias("id"), group(run).alias("group"),
        F.when(run["test"]["random"], step(run)).otherwise(-1).alias("chance"),
    )
    return F.transform(judged, row)


@dataclass(frozen=True)
class Cutoffs:
    """Per group of runs the least bin of -log10 chance that counts as a find; a group without one has no finds."""

    by_group: dict[int, int] = field(default_factory=dict)


def calibrate(docs: DataFrame, text: str = "text", false_share: float = 0.05) -> Cutoffs:
    """Sets the cutoffs from all different long runs of the corpus. Only one count for each group and bin reaches the driver."""
    runs = docs.where(F.col(text).rlike(RANDOM_RUN)).select(F.explode(random_runs(text)).alias("run"))
    runs = runs.select("run.id", "run.group", "run.chance").where("group is not null").distinct()
    counts = runs.groupBy("group", "chance").count().collect()
    cutoffs = {}
    for group in {row["group"] for row in counts}:
        own = {row["chance"]: row["count"] for row in counts if row["group"] == group}
        every, reached = sum(own.values()), 0
        for step in sorted((x for x in own if x >= 0), reverse=True):
            reached += own[step]
            if 10 ** (-step / CHANCE_STEPS) * every <= false_share * reached:
                cutoffs[group] = step
    return Cutoffs(cutoffs)


def _as_spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def _clear_runs(spans: Column) -> Column:
    """``spans``, in order of start, without the random runs that touch a span of another kind.

    One pass knows how far the named spans so far reach, one from the end where the next of them starts.
    """
    span_type = "struct<start:int,rank:int,end:int,kind:string>"
    named = lambda span: span["rank"] < len(PATTERNS)
    kept = lambda span, clear: F.when(named(span) | clear, span)
    reach = lambda end, span: F.when(named(span), F.greatest(end, span["end"])).otherwise(end)
    after = _scan(spans, F.lit(0), reach, lambda end, span: kept(span, end <= span["start"]), span_type)
    upcoming = lambda start, span: F.when(named(span), span["start"]).otherwise(start)
    backwards = F.reverse(F.filter(after, lambda span: span.isNotNull()))
    before = _scan(backwards, F.lit(2**31 - 1), upcoming, lambda start, span: kept(span, span["end"] <= start), span_type)
    return F.reverse(F.filter(before, lambda span: span.isNotNull()))


def find_secrets(docs: DataFrame, cutoffs: Cutoffs, text: str = "text") -> DataFrame:
    """Adds ``base_spans`` and ``spans``, arrays of ``(start, rank, end, kind)`` in order of start, then kind.

    Positions count characters, the end is exclusive. ``spans`` has the base spans and those random runs that touch none
    of them. Null and empty texts have none. A column of these names is replaced.
    """
    spans = [_as_spans(matches(text, pattern, group, least), rank, kind) for rank, (kind, pattern, group, least) in enumerate(PATTERNS)]
    found = docs.withColumn("base_spans", F.array_sort(F.concat(*spans)))
    if not cutoffs.by_group:
        return found.withColumn("spans", F.col("base_spans"))
    least = F.create_map(*[F.lit(x) for group in sorted(cutoffs.by_group.items()) for x in group])
    enough = lambda run: F.coalesce(run["chance"] >= F.element_at(least, run["group"]), F.lit(False))
    runs = _as_spans(F.filter(random_runs(text), enough), len(PATTERNS), RANDOM_KIND)
    both = found.withColumn("spans", F.when(F.col(text).rlike(RANDOM_RUN), F.array_sort(F.concat("base_spans", runs))).otherwise(F.col("base_spans")))
    mixed = F.exists("spans", lambda span: span["rank"] == len(PATTERNS)) & (F.size("base_spans") > 0)
    return both.withColumn("spans", F.when(mixed, _clear_runs(F.col("spans"))).otherwise(F.col("spans")))


def redact(docs: DataFrame, cutoffs: Cutoffs, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``find_secrets`` in column ``text`` replaced by ``mask``; overlapping spans share one."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), cutoffs)
    stretch = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    # What stays: the stretch before each span that begins behind all earlier ones, and the rest of the text.
    before = _scan(F.col("spans"), F.lit(0), lambda at, span: F.greatest(at, span["end"]), lambda at, span: F.when(span["start"] >= at, stretch(at, span["start"])), "struct<start:int,end:int>")
    rest = stretch(F.array_max(F.transform("spans", lambda span: span["end"])), F.length("text"))
    found = found.withColumn("kept", F.when(F.size("spans") > 0, F.array_append(F.filter(before, lambda part: part.isNotNull()), rest)))
    # A position is found by walking there, so each block of stretches first gets its own part of the text.
    cut = lambda whole, start, end: F.substr(whole, start + 1, end - start)
    own = lambda block: F.struct(block.alias("kept"), block[0]["start"].alias("start"), cut(F.col("text"), block[0]["start"], F.element_at(block, -1)["end"]).alias("text"))
    joined = lambda part: F.array_join(F.transform(part["kept"], lambda kept: cut(part["text"], kept["start"] - part["start"], kept["end"] - part["start"])), mask)
    masked = F.array_join(F.transform(F.transform(_blocks(F.col("kept")), own), joined), mask)
    masked = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select(*[masked.alias(name) if name == text else F.col("row")[name].alias(name) for name in docs.columns])


def _as_text(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))))


def document_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each named kind, and where all of them stand."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, calibrate(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(_as_text("base_spans").cast("binary"), 256).alias("base_sha256"), _as_text("spans").alias("spans"))
