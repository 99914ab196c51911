"""As-of lookup of a dated series: the value in force on each fact's date.

Spark has no as-of join, and a correlated "latest on or before" subquery
becomes a nested-loop join. Instead, each series is cut into months. A month
holds its own dated values and the one it begins with, and a month without
values repeats the last one. A fact then finds its value with two equi-joins:

1. to the series bounds (first and last date) on the series key, which clamps
   the lookup day into the series' span (a date before the first row takes the
   first value when ``fallback_earliest``), and
2. to the series' months on ``(key, month)``, where the latest of at most 32
   values on or before the day is taken.

The bounds hold one row per series key. Unless there are very many, they go to
all tasks, so that facts are not shuffled for them. The second join is hash-partitioned on ``(key, month)``, so a key
holding a third of the facts still spreads over its months instead of being
sorted in one window task, and no series is expanded to days. Facts that skip
the lookup (NULL key) keep their own date, so they spread by month too rather
than hashing to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.store import materialize

#: Up to this many series, their bounds are sent to all tasks (about 100 bytes each).
BROADCAST_SERIES = 500_000


def series_months(series: DataFrame, keys: list[str], date_col: str, value_col: str) -> DataFrame:
    """One row per key and month of the series' span: ``_asof_points``, its dated values after the one it begins with."""
    months = (series.groupBy(*keys, F.trunc(date_col, "month").alias("_asof_month"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col(date_col).alias("day"), F.col(value_col).alias("value")))).alias("_own")))
    w = Window.partitionBy(*keys).orderBy("_asof_month")
    last = F.slice("_own", -1, 1)
    rest = F.coalesce(F.months_between(F.lead("_asof_month").over(w), "_asof_month").cast("int"), F.lit(1))
    months = months.select(*keys, "_asof_month", last.alias("_last"), rest.alias("_n"),
                           F.concat(F.coalesce(F.lag(last).over(w), F.slice("_own", 1, 0)), "_own").alias("_all"))
    return months.select(*keys, "_asof_month", "_last", "_all", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_k")).select(
        *keys, F.add_months("_asof_month", F.col("_k")).alias("_asof_month"),
        F.when(F.col("_k") == 0, F.col("_all")).otherwise(F.col("_last")).alias("_asof_points"))


def series_bounds(series: DataFrame, keys: list[str], date_col: str, value_col: str) -> DataFrame:
    return series.groupBy(*keys).agg(F.min(date_col).alias("_asof_first"), F.max(date_col).alias("_asof_last"))


def asof_lookup(facts: DataFrame, series: DataFrame, fact_keys: list[Column], series_keys: list[str],
                fact_date: Column, date_col: str, value_col: str, out_col: str,
                fallback_earliest: bool = True) -> DataFrame:
    """Add ``out_col``: the series value of the latest date on or before ``fact_date``.

    ``fact_keys`` are expressions over ``facts`` matched in order to
    ``series_keys``; a NULL key skips the lookup. Without a value on or before
    the date, the series' earliest value is used when ``fallback_earliest``,
    else NULL. A fact without a date gets NULL. The series must hold one
    row per key and date.
    """
    kcols = [f"_asof_k{i}" for i in range(len(series_keys))]
    f = facts.select("*", *[k.alias(c) for k, c in zip(fact_keys, kcols)], fact_date.alias("_asof_d"))
    bounds = series_bounds(series, series_keys, date_col, value_col)
    bounds = bounds.select(*[F.col(s).alias(c) for s, c in zip(series_keys, kcols)],
                           "_asof_first", "_asof_last")
    bounds = materialize(bounds)
    f = f.join(F.broadcast(bounds) if bounds.count() <= BROADCAST_SERIES else bounds, kcols, "left")
    if fallback_earliest:
        day = F.when(F.col("_asof_d") < F.col("_asof_first"), F.col("_asof_first")).otherwise(F.least("_asof_d", "_asof_last"))
    else:
        day = F.when(F.col("_asof_d") >= F.col("_asof_first"), F.least("_asof_d", "_asof_last"))
    f = f.withColumn("_asof_day", F.when(F.col("_asof_d").isNotNull(), F.coalesce(day, F.col("_asof_d"))))
    months = series_months(series, series_keys, date_col, value_col)
    months = months.select(*[F.col(s).alias(c) for s, c in zip(series_keys, kcols)], "_asof_month", "_asof_points")
    out = f.withColumn("_asof_month", F.trunc("_asof_day", "month")).join(months, kcols + ["_asof_month"], "left")
    in_force = F.try_element_at(F.filter("_asof_points", lambda p: p["day"] <= F.col("_asof_day")), F.lit(-1))
    return (out.withColumn(out_col, in_force["value"])
            .drop(*kcols, "_asof_d", "_asof_first", "_asof_last", "_asof_day", "_asof_month", "_asof_points"))
