"""What a watermark delay would cost: entries of late deliveries, counted for several delays at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.windows import sliding_window

SECOND, DAY = 1_000_000, 86_400_000_000


def _max_before(rows: DataFrame, group: list[str], time: Column) -> Column:
    """The largest ``newest`` of the group's rows with a smaller ``time``."""
    return F.max("newest").over(Window.partitionBy(*group).orderBy(time).rangeBetween(Window.unboundedPreceding, -1))


def newest_before(deliveries: DataFrame) -> DataFrame:
    """``at, before``: the largest ``newest`` among rows with a smaller ``at`` (both in microseconds).

    A running maximum over all rows without a window over all rows: first over
    days, then over the seconds of a day, then over the microseconds of a second.
    Rows of equal ``at`` are combined before, so each of these windows has a
    bounded number of rows, however many deliveries a second has.
    """
    instants = deliveries.groupBy("at").agg(F.max("newest").alias("newest"))
    instants = instants.withColumn("second", F.floor(F.col("at") / SECOND)).withColumn("day", F.floor(F.col("at") / DAY))
    seconds = instants.groupBy("day", "second").agg(F.max("newest").alias("newest"))
    days = seconds.groupBy("day").agg(F.max("newest").alias("newest"))
    before_day = days.select("day", _max_before(days, [], F.col("day")).alias("before_day"))
    before_second = seconds.select("day", "second", _max_before(seconds, ["day"], F.col("second")).alias("before_second")).join(before_day, "day")
    within = instants.select("at", "second", _max_before(instants, ["second"], F.col("at")).alias("within"))
    return within.join(before_second.drop("day"), "second").select("at", F.greatest("within", "before_second", "before_day").alias("before"))


def watermark_losses(statuses: DataFrame, delays: Sequence[int]) -> DataFrame:
    """``delay_seconds, entries, lost, lost_share``: window entries lost at each watermark delay.

    Every delivery is an entry of each window that holds its ``created_at``. With
    a watermark an entry is lost if its window ended at least the delay before
    the newest posting time received earlier.
    """
    ended = statuses.select(F.unix_micros("received_at").alias("at"), "created_at")
    entries = ended.groupBy("at", sliding_window("created_at").alias("window")).agg(F.count(F.lit(1)).alias("entries"), F.max(F.unix_micros("created_at")).alias("newest"))
    entries = entries.withColumn("end", F.unix_micros("window.end"))
    lag = F.col("before") - F.col("end")
    known = entries.select("at", "end", "entries").join(newest_before(entries), "at")
    lost = [F.sum(F.when(lag >= delay * SECOND, F.col("entries")).otherwise(0)).alias(str(delay)) for delay in delays]
    totals = known.agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"), *lost)
    rows = F.explode(F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.coalesce(F.col(str(d)), F.lit(0)).alias("lost")) for d in delays]))
    found = totals.select("entries", rows.alias("row")).select("row.delay_seconds", "entries", "row.lost")
    return found.withColumn("lost_share", F.when(F.col("entries") > 0, F.col("lost") / F.col("entries")))
