"""Budgets: monthly targets per category, and what was spent or earned against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.core import add_months, live, month_text
from sparkledger.functions.tree import root_paths
from sparkledger.sources.tables import MONEY


def budget_items(budgets: DataFrame, items: DataFrame) -> DataFrame:
    """Live items of live budgets: ``item_id``, the budget's name and the ``category_id``."""
    names = live(budgets).select("book_id", F.col("z_pk").alias("zbudget"), F.col("zname").alias("budget"))
    return live(items).join(names, ["book_id", "zbudget"]).select(
        "book_id", F.col("z_pk").alias("item_id"), "budget", F.col("zcategorytag").alias("category_id"))


def budget_targets(items: DataFrame, targets: DataFrame, categories: DataFrame) -> DataFrame:
    """Every live target with its budget, category path and raw effective-date number (YYYYMM01).

    ``items`` are those of ``budget_items``. The category is NULL where the
    item has none or one outside the category tree.
    """
    paths = categories.select("book_id", F.col("id").alias("category_id"), F.col("full_name").alias("category"))
    return (live(targets).withColumnRenamed("zlineitem", "item_id").join(items, ["book_id", "item_id"])
            .join(paths, ["book_id", "category_id"], "left")
            .select("book_id", F.col("z_pk").alias("target_id"), "item_id", "budget", "category",
                    F.col("zeffectivedatenum").alias("effective"), F.col("zamount").alias("target")))


def _with_subcategories(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Each item with its own category and all below it."""
    below = root_paths(categories.select("book_id", "id", "parent_id"), "id").select(
        "book_id", F.explode("path.id").alias("category_id"), F.col("id").alias("_below"))
    return (items.select("book_id", "item_id", "category_id").join(below, ["book_id", "category_id"])
            .select("book_id", "item_id", F.col("_below").alias("category_id")))


def budget_vs_actual(items: DataFrame, targets: DataFrame, categories: DataFrame, splits_base: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Target, actual and remainder per budget item and month, for the twelve full months before ``as_of``.

    A month's target is the latest one in effect on its first day; months
    before an item's first target have no row. Actuals are the lines of the
    item's category and of those below it, without transfers and excluded
    ones, positive for spending and for income alike. Lines are summed per
    category and month before they meet the items, so a line that several
    items cover is read once.
    """
    end = as_of.replace(day=1)
    start = add_months(end, -12)
    months = F.sequence(F.lit(start), F.lit(add_months(end, -1)), F.expr("INTERVAL 1 MONTH"))

    items = items.join(categories.select("book_id", F.col("id").alias("category_id"), F.col("full_name").alias("category"),
                                         "kind"), ["book_id", "category_id"])
    in_force = (live(targets).select("book_id", F.col("zlineitem").alias("item_id"), "z_pk", "zeffectivedatenum", "zamount",
                                     F.explode(months).alias("_month"))
                .where(F.col("zeffectivedatenum") <= F.date_format("_month", "yyyyMMdd").cast("int"))
                .groupBy("book_id", "item_id", month_text("_month").alias("month"))
                .agg(F.max_by("zamount", F.struct("zeffectivedatenum", "z_pk")).alias("target")))
    sums = (splits_base.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))
                              & ~F.col("is_transfer") & (F.col("excluded") == 0))
            .groupBy("book_id", "category_id", month_text("date").alias("month")).agg(F.sum("amount_base").alias("_sum")))
    actual = (_with_subcategories(items, categories).join(sums, ["book_id", "category_id"])
              .groupBy("book_id", "item_id", "month").agg(F.sum("_sum").alias("_sum")))
    signed = F.when(F.col("kind") == "income", F.col("_sum")).otherwise(-F.col("_sum"))
    return (in_force.join(items, ["book_id", "item_id"]).join(actual, ["book_id", "item_id", "month"], "left")
            .withColumn("actual_base", F.coalesce(signed, F.lit(0)).cast(MONEY))
            .select("book_id", "item_id", "month", "budget", "category", "target", "actual_base",
                    (F.col("target") - F.col("actual_base")).cast(MONEY).alias("left_base")))
