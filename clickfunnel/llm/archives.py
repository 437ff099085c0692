"""Web archives (WARC): write pages as records, read archives back with segments put together again.

Writing: equal payloads are stored once, as the response with the smallest key; the others become revisit
records that refer to it. A response carries its HTTP message with chunked transfer framing. A record
longer than ``segment_bytes`` is split into a first segment and continuation records. Records are rows of
Spark's text writer, whose line separator is the blank line that ends a record, so every file is a
valid archive and files go wherever Spark can write.

Reading: archives are parsed record by record. Continuation records are grouped by the identifier of
their first segment, put in order of segment number, and checked against the declared total length;
chunked framing is then decoded.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from clickfunnel.plans.storage import stage_table
from clickfunnel.session import new_work_dir

CRLF = "\r\n"
RECORD_ID = "<urn:record:%s>"
RECORD_FIELDS = (
    "record_id string, record_type string, url string, refers_to string, origin_id string, "
    "segment int, total_bytes long, complete boolean, block binary"
)
BATCH_BYTES = 16 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base32. Five hex digits are four base32 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: str, size: int, wrap) -> Column:
    """The bytes of column ``data`` cut every ``size`` bytes, each piece passed through ``wrap``, joined."""
    starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1).cast("long"), F.octet_length(data).cast("long"), F.lit(size).cast("long")))
    return F.concat_ws("", F.transform(starts, lambda at: wrap(F.col(data).substr(at.cast("int"), F.lit(size)))))


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    text: str = "html",
    revisit_from_bytes: int = 0,
    segment_bytes: int = 1 << 16,
    chunk_bytes: int = 1 << 14,
    records_per_file: int = 4096,
) -> None:
    """Writes one record for each page, plus continuation records for long ones, into the new folder ``path``.

    ``key`` must be unique and not null. A null text is an empty payload, a null url leaves the header out.
    Payloads shorter than ``revisit_from_bytes`` are always stored. An empty table writes no record.
    """
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload")))
    repeated = (
        pages.where(F.octet_length("payload") >= revisit_from_bytes)
        .groupBy("digest").agg(F.min("key").alias("first_key"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first_key")
    )
    pages = pages.join(repeated, "digest", "left")
    revisit = F.col("first_key") < F.col("key")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked = _pieces("payload", chunk_bytes, lambda x: F.concat(F.hex(F.octet_length(x)), F.lit(CRLF), x.cast("string"), F.lit(CRLF)))
    message = F.when(revisit, F.lit("HTTP/1.1 200 OK\r\n\r\n")).otherwise(F.concat(F.lit(head), chunked, F.lit("0\r\n\r\n")))
    records = pages.select("key", "url", "digest", F.when(revisit, F.col("first_key")).alias("first_key"), message.cast("binary").alias("message"))
    segments = F.greatest(F.lit(1), F.ceil(F.octet_length("message") / segment_bytes)).cast("int")
    records = records.withColumn("segments", segments).withColumn("segment", F.explode(F.sequence(F.lit(1), "segments")))

    origin = F.format_string(RECORD_ID, F.col("key").cast("string"))
    later = F.format_string(RECORD_ID, F.concat_ws(":", F.col("key").cast("string"), F.col("segment").cast("string")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))
    only = lambda condition, value: F.when(condition, value).otherwise(F.lit(""))
    first = F.col("segment") == 1
    block = F.col("message").substr((F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    kind = F.when(~first, "continuation").when(F.col("first_key").isNotNull(), "revisit").otherwise("response")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(first, origin).otherwise(later)),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        only(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))),
        only(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        only(first & F.col("first_key").isNotNull(), line("WARC-Refers-To", F.format_string(RECORD_ID, F.col("first_key").cast("string")))),
        only(F.col("segments") > 1, line("WARC-Segment-Number", F.col("segment"))),
        only(~first, line("WARC-Segment-Origin-ID", origin)),
        only(~first & (F.col("segment") == F.col("segments")), line("WARC-Segment-Total-Length", F.octet_length("message"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
        F.lit(CRLF),
        block.cast("string"),
    )
    writer = records.select(record.alias("value")).write.option("lineSep", CRLF + CRLF)
    writer.option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields (names in lower case), block, and whether the block has its declared length."""
    while start := stream.readline():
        if not start.strip():
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields.get("content-length") or 0)
        block = stream.read(length)
        yield fields, block, len(block) == length


def http_payload(message: bytes) -> bytes | None:
    """The body of an HTTP message, chunked framing removed; null if the framing breaks off."""
    head, _, body = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _read_files(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    number = lambda value: int(value) if value else None
    rows, held = [], 0
    for batch in files:
        for content in batch["content"]:
            raw = io.BytesIO(content)
            for fields, block, complete in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw):
                get = fields.get
                rows.append((
                    get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"), get("warc-segment-origin-id"),
                    number(get("warc-segment-number")), number(get("warc-segment-total-length")), complete, block,
                ))
                held += len(block)
                if held > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=names).astype({"segment": "Int32", "total_bytes": "Int64"})
                    rows, held = [], 0
    yield pd.DataFrame(rows, columns=names).astype({"segment": "Int32", "total_bytes": "Int64"})


@F.pandas_udf(BinaryType())
def _payloads(messages: pd.Series) -> pd.Series:
    return messages.map(lambda message: None if message is None else http_payload(message))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: ``record_id, record_type, url, refers_to, complete, payload``.

    Segments become one record. A record that lacks a segment or bytes has ``complete`` false and a null payload;
    a segment that is stored twice counts once. Each file must fit one row (2 GB at most).
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInPandas(_read_files, RECORD_FIELDS)
    whole = records.where("segment is null")
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    joined = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            *[F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in ("record_type", "url", "refers_to")],
            F.max("total_bytes").alias("total_bytes"), F.min("complete").alias("complete"), F.max("segment").alias("last"), parts.alias("parts"),
        )
        .withColumn("block", F.concat_ws("", F.transform("parts", lambda part: part["block"].cast("string"))).cast("binary"))
        .withColumn("complete", F.col("complete") & (F.size("parts") == F.col("last")) & F.coalesce(F.octet_length("block") == F.col("total_bytes"), F.lit(False)))
    )
    columns = ["record_id", "record_type", "url", "refers_to", "complete", "block"]
    together = whole.select(columns).union(joined.select(columns))
    return together.select(*columns[:-1], _payloads(F.when(F.col("complete"), F.col("block"))).alias("payload"))


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back, and lists each page's record with the size and digest of its
    full payload; a revisit takes both from the response it refers to."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    key = lambda name: F.regexp_extract(name, r"^<urn:record:(-?\d+)>$", 1).cast("long")
    found = read_archives(spark, path).select(
        key("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", F.when(F.col("refers_to").isNotNull(), key("refers_to")).alias("refers_to"),
    )
    found = stage_table(found, "archive-records")
    responses = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(responses, "refers_to", "left")
    return found.where("record_type = 'response'").unionByName(revisits)
