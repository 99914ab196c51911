"""Cash of single accounts: the bank's figure against the ledger's, and what scheduled payments will leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.core import add_months
from sparkledger.sources.tables import MONEY

#: Days or months between two repeats, by the rule's frequency.
REPEAT_DAYS = {"weekly": 7, "semimonthly": 15}
REPEAT_MONTHS = {"monthly": 1, "yearly": 12}


def bank_balance_check(open_accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bank-reported against ledger balance of each open account on the day of its last download.

    ``uncleared`` is the part of the ledger balance that the bank has not
    confirmed. Accounts without a reported balance or a download are left out.
    """
    acc = (open_accounts.where(F.col("bank_reported_balance").isNotNull() & F.col("last_download_date").isNotNull())
           .select("book_id", F.col("id").alias("account_id"), "last_download_date",
                   F.col("bank_reported_balance").alias("reported")))
    sums = (transactions.where(F.col("kind") != "scheduled").join(acc, ["book_id", "account_id"])
            .where(F.col("date") <= F.col("last_download_date")).groupBy("book_id", "account_id")
            .agg(F.sum("amount").alias("ledger"),
                 F.sum(F.when(F.col("status") == "uncleared", F.col("amount"))).alias("uncleared")))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY).alias(c)
    return (acc.join(sums, ["book_id", "account_id"], "left")
            .select("book_id", "account_id", "last_download_date", "reported", money("ledger"), money("uncleared"))
            .withColumn("difference", (F.col("reported") - F.col("ledger")).cast(MONEY)))


def _due(scheduled: DataFrame, as_of: dt.date, end: dt.date) -> DataFrame:
    """One row per scheduled transaction and day after ``as_of`` up to ``end`` on which it falls due.

    Only repeats near that period are built, however old the first one is.
    """
    rule = F.try_parse_json("recurrence")
    field = lambda name, kind: F.try_variant_get(rule, f"$.{name}", kind)
    per = lambda steps: F.coalesce(*(F.when(F.col("_frequency") == k, F.lit(n)) for k, n in steps.items())) * F.col("_interval")
    months_to = lambda day: (F.lit(day.year * 12 + day.month) - F.year("date") * 12 - F.month("date"))
    repeats = lambda low, high: F.sequence(F.greatest(low, F.lit(0)).cast("long"), F.greatest(low, high, F.lit(0)).cast("long"))
    rows = (scheduled.withColumns({"_frequency": field("frequency", "string"), "_interval": field("interval", "long"),
                                   "_times": field("occurrences", "long")})
            .withColumn("_interval", F.when(F.col("_interval") >= 1, F.least("_interval", F.lit(100_000))))
            .withColumns({"_days": per(REPEAT_DAYS), "_months": per(REPEAT_MONTHS)}))
    k = (F.when(F.col("_days").isNotNull(), repeats(F.floor(F.datediff(F.lit(as_of), "date") / F.col("_days")),
                                                    F.floor(F.datediff(F.lit(end), "date") / F.col("_days"))))
         .when(F.col("_months").isNotNull(), repeats(F.floor(months_to(as_of) / F.col("_months")),
                                                     F.floor(months_to(end) / F.col("_months"))))
         .otherwise(F.array(F.lit(0).cast("long"))))
    day = (F.when(F.col("_days").isNotNull(), F.date_add("date", (F.col("_k") * F.col("_days")).cast("int")))
           .when(F.col("_months").isNotNull(), F.add_months("date", (F.col("_k") * F.col("_months")).cast("int")))
           .otherwise(F.col("date")))
    return (rows.withColumn("_k", F.explode(k)).where(F.col("_times").isNull() | F.col("_days").isNull() & F.col("_months").isNull()
                                                      | (F.col("_k") < F.col("_times")))
            .select("book_id", "account_id", day.alias("date"), "amount")
            .where((F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(end))))


def cash_forecast(transactions: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each account's balance on every day of the year after ``as_of`` on which something falls due.

    A scheduled transaction first falls due on its date and repeats by its
    rule; without a usable rule it falls due once. ``due`` is the day's sum,
    ``balance`` the balance at ``as_of`` plus all that fell due since.
    """
    rules = txns.where(F.col("zrecurrencejson").isNotNull()).select(
        "book_id", F.col("z_pk").alias("id"), F.col("zrecurrencejson").alias("recurrence"))
    scheduled = (transactions.where(F.col("kind") == "scheduled").select("book_id", "id", "account_id", "date", "amount")
                 .join(rules, ["book_id", "id"], "left"))
    due = (_due(scheduled, as_of, add_months(as_of, 12)).groupBy("book_id", "account_id", "date")
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("due")))
    cash = (transactions.where((F.col("kind") != "scheduled") & (F.col("date") <= F.lit(as_of)))
            .groupBy("book_id", "account_id").agg(F.sum("amount").alias("_cash")))
    # at most one row per day of the year and account
    so_far = Window.partitionBy("book_id", "account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (due.join(cash, ["book_id", "account_id"], "left")
            .select("book_id", "account_id", "date", F.col("due").cast(MONEY).alias("due"),
                    (F.coalesce("_cash", F.lit(0)) + F.sum("due").over(so_far)).cast(MONEY).alias("balance")))
