"""The dwell measures that were logged nearest to each page view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WITHIN_SECONDS = 10


def pageview_dwell(views: DataFrame, dwell: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """Every row of ``views (day, guid, path, milis)`` with ``dwellSec, tos, tor`` of the nearest dwell row of its visitor and path.

    ``dwell`` has ``guid, path, sec, tos, tor``; a ``sec`` of 0 is unknown. Rows more than ``within`` seconds away don't count, and of equally near ones the
    smallest ``sec``, then ``tos``, then ``tor`` does. The measures are null where there is none, or if the view lacks visitor, path or time.

    A dwell row knows the seconds logged before and after it, so a view joins only the one that is nearest and nothing is left to choose or group afterwards.
    Time is cut into spans, which deals a busy visitor to different tasks. They are much longer than ``within``, so that few dwell rows are near two of them
    and have to be in both. A view that can't have a dwell row gets a number of its own instead of a span, so that such views don't meet in one task.
    """
    span = lambda second: F.floor(second / (60 * within))
    second = F.when((F.col("guid") != "") & F.col("path").isNotNull(), F.call_function("div", F.col("milis"), F.lit(1000)))
    views = views.withColumn("second", second).withColumn("span", F.coalesce(span(F.col("second")), F.monotonically_increasing_id()))
    spans = F.explode(F.sequence(span(F.col("sec") - within), span(F.col("sec") + within)))
    logged = dwell.where("sec <> 0 AND guid <> '' AND path IS NOT NULL").select("guid", "path", "sec", "tos", "tor", spans.alias("span"))
    in_time = Window.partitionBy("guid", "path", "span").orderBy("sec", "tos", "tor")
    first_of_second = logged.withColumn("before", F.lag("sec").over(in_time)).where("before IS NULL OR before < sec")
    logged = first_of_second.withColumn("after", F.lead("sec").over(in_time))
    nearest = f"""
        v.guid = d.guid AND v.path = d.path AND v.span = d.span AND abs(v.second - d.sec) <= {within}
        AND (d.before IS NULL OR v.second - d.before > d.sec - v.second)
        AND (d.after IS NULL OR v.second - d.sec <= d.after - v.second)
    """
    return views.alias("v").join(logged.alias("d"), F.expr(nearest), "left").select("v.day", "v.guid", "v.path", "v.milis", F.col("d.sec").alias("dwellSec"), "d.tos", "d.tor")
