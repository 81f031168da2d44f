"""Short-range forecasts of monthly counts per group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_by_share(monthly: DataFrame, group: str, month: str, count: str, start: dt.date, months: int = 3,
                      history: int = 12) -> DataFrame:
    """Forecast ``count`` per ``group`` for ``months`` months from ``start``, the first day of a month.

    ``monthly`` has one row per group and month (its first day); months
    without a row count 0, and months from ``start`` on are ignored. The daily
    rate of all groups together follows a straight line through the last
    ``history`` months. Each group gets its share of those months, since single
    groups are too small for a trend of their own. Every group with a row
    before ``start`` is forecast, NULL included; no forecast is below 0.
    """
    known = monthly.filter(F.col(month) < F.lit(start))
    back = F.months_between(F.col(month), F.lit(start)).cast("int")  # -1 is the last month before the start
    recent = known.withColumn("_x", back).filter(F.col("_x") >= -history)
    first = known.agg(F.greatest(F.min(back), F.lit(-history)).alias("_first"))
    spine = first.filter("_first is not null").select(F.explode(F.sequence(F.col("_first"), F.lit(-1))).alias("_x"))
    days = lambda x: F.dayofmonth(F.last_day(F.add_months(F.lit(start), x)))
    total = (spine.join(recent.groupBy("_x").agg(F.sum(count).alias("_n")), "_x", "left")
             .select("_x", (F.coalesce("_n", F.lit(0)) / days(F.col("_x"))).alias("_rate")))
    line = total.agg(F.coalesce(F.regr_slope("_rate", "_x"), F.lit(0.0)).alias("_slope"), F.avg("_rate").alias("_mean"),
                     F.avg("_x").alias("_centre"))
    share = (known.groupBy(group).agg(F.sum(F.when(back >= -history, F.col(count)).otherwise(0)).alias("_own"))
             .crossJoin(F.broadcast(recent.agg(F.sum(count).alias("_all")))))  # one row
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    rate = F.greatest(F.col("_mean") + F.col("_slope") * (F.col("_ahead") - F.col("_centre")), F.lit(0.0))
    own = F.coalesce(F.try_divide("_own", "_all"), F.lit(0.0))
    return (share.crossJoin(F.broadcast(line)).withColumn("_ahead", ahead)
            .select(group, F.add_months(F.lit(start), F.col("_ahead")).alias(month),
                    (rate * days(F.col("_ahead")) * own).alias("forecast")))
