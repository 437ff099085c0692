"""Visitor sessions, split from the page-view log while it arrives as a stream.

A session closes when its visitor has no view for 30 minutes of log time. Every batch of views shrinks to fragments of sessions, which merge
with each other and with stored sessions wherever the pause between them is short enough. So late views may extend a session or join
two, and neither the order of arrival nor the cut into batches matters. Under the work folder:

* ``fragments``  what each batch brought;
* ``state``      the sessions that each batch made or changed, by the day they end; one that went into another has no views;
* ``closed``     what readers are told: sessions as they close, corrections, and again no views for what isn't a closed session any more;
* ``clock``      the latest view after each batch.

A batch only reads sessions that end late enough to be touched by its views, of the visitors that it has. Everything is written under the
batch's number, so a batch that runs again after a stop replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import is_paid, page_kind
from clickfunnel.plans.features import pageview_events
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.streaming.source import read_written, table_stream

PAUSE = 1_800_000
HOUR, DAY = 3_600_000, 86_400_000
SESSION = "guid string, start long, end long, views long, purchases long, entry struct<t: long, code: int>, exit struct<t: long, code: int>"
STORED = f"{SESSION}, batch_id long, end_day long"


def _day(t: Column) -> Column:
    return F.floor(t / DAY)


def fragments(views: DataFrame) -> DataFrame:
    """Equal views of one moment, ``views (guid, t, code)``, as the smallest sessions there are."""
    moment, code = F.struct("t", "code"), F.col("code")
    counted = views.groupBy("guid", "t", "code").agg(F.count("*").alias("views"))
    purchases = F.when(is_paid(code), F.col("views")).otherwise(0)
    return counted.select("guid", F.col("t").alias("start"), F.col("t").alias("end"), "views", purchases.alias("purchases"), moment.alias("entry"), moment.alias("exit"))


def _joined(parts: DataFrame, *key: str, pause: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_begins", F.coalesce(F.col("start") > before + pause, F.lit(True)).cast("int"))
    parts = parts.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return parts.groupBy(*key, "_number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("views").alias("views"), F.sum("purchases").alias("purchases"), F.min("entry").alias("entry"), F.max("exit").alias("exit")
    )


def merge_sessions(parts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Joins what lies at most ``pause`` apart. Within an hour first, so that a busy visitor has a few rows left when all its hours meet."""
    hourly = _joined(parts.withColumn("_hour", F.floor(F.col("start") / HOUR)), "guid", "_hour", pause=pause)
    return _joined(hourly, "guid", pause=pause).select(parts.columns)


def _latest(rows: DataFrame) -> DataFrame:
    """The last word on each session, without those that are gone."""
    others = [name for name in rows.columns if name not in ("guid", "start", "batch_id", "end_day")]
    latest = rows.groupBy("guid", "start").agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
    return latest.select("guid", "start", "row.*").where("views > 0")


def process_batch(views: DataFrame, batch_id: int, work_dir: str, pause: int = PAUSE) -> None:
    """Takes in a batch of ``views (guid, t, code)``."""
    spark, here = views.sparkSession, f"batch_id={batch_id}"
    merge_sessions(fragments(views), pause).write.mode("overwrite").parquet(f"{work_dir}/fragments/{here}")
    fresh = spark.read.schema(SESSION).parquet(f"{work_dir}/fragments/{here}")
    first, last = fresh.agg(F.min("start"), F.max("end")).first()
    if first is None:
        return
    stored = read_written(spark, f"{work_dir}/state", STORED).where(F.col("batch_id") < batch_id)
    near = _latest(stored.where(F.col("end_day") >= _day(F.lit(first - pause)))).join(fresh.select("guid").distinct(), "guid", "left_semi")
    merged = merge_sessions(fresh.unionByName(near), pause)
    known = near.select("guid", "start", F.col("views").alias("_known"))
    changed = merged.join(known, ["guid", "start"], "left").where("_known IS NULL OR _known < views").drop("_known")
    gone = near.join(merged, ["guid", "start"], "left_anti").withColumn("views", F.lit(0).cast("long"))
    changed.unionByName(gone).withColumn("end_day", _day(F.col("end"))).write.mode("overwrite").partitionBy("end_day").parquet(f"{work_dir}/state/{here}")

    clock = read_written(spark, f"{work_dir}/clock", "last long, batch_id long").where(F.col("batch_id") < batch_id)
    before = clock.agg(F.max("last")).first()[0]
    now = max(last, before if before is not None else last)
    written = spark.read.schema(STORED.replace(", batch_id long", "")).parquet(f"{work_dir}/state/{here}").drop("end_day")
    is_closed = F.col("end") + pause < now
    told = written.withColumn("views", F.when(is_closed, F.col("views")).otherwise(0))
    if before is not None:  # others that closed because the log went on
        waiting = _latest(stored.where(F.col("end_day") >= _day(F.lit(before - pause)))).where(is_closed & (F.col("end") + pause >= before))
        told = told.unionByName(waiting.join(written, ["guid", "start"], "left_anti"))
    told.write.mode("overwrite").parquet(f"{work_dir}/closed/{here}")
    spark.createDataFrame([(now,)], "last long").write.mode("overwrite").parquet(f"{work_dir}/clock/{here}")


def _readable(sessions: DataFrame) -> DataFrame:
    entry, exit_ = page_kind(F.col("entry.code")), page_kind(F.col("exit.code"))
    return sessions.select("guid", F.col("start").alias("startMilis"), F.col("end").alias("endMilis"), "views", "purchases", entry.alias("entryKind"), exit_.alias("exitKind"))


def current_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """All sessions so far, open ones included."""
    return _readable(_latest(read_written(spark, f"{work_dir}/state", STORED)))


def closed_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """The sessions that have closed, as corrected since."""
    return _readable(_latest(read_written(spark, f"{work_dir}/closed", f"{SESSION}, batch_id long")))


def run_to_completion(
    spark: SparkSession, source_path: str, categories: Mapping[str, int], work_dir: str, profile: SiteProfile = DEFAULT_PROFILE, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Takes in the page views that have arrived since the last run, and returns all sessions."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        views = pageview_events(batch, categories, profile, others=["milis"]).where("guid <> '' AND milis IS NOT NULL")
        process_batch(views, batch_id, work_dir)

    stream = table_stream(spark, source_path, max_files_per_trigger)
    stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return current_sessions(spark, work_dir)
