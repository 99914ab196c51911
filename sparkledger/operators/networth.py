"""Balances, holdings and net worth, per account, type, currency and month.

Aggregation always happens before a join (lots per position, amounts per
account and month) so hot accounts are reduced map-side, and the only
windows run over an account's or position's months, whose size is bounded
by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.asof import asof_lookup
from sparkledger.functions.core import epoch_date, live, month_text, pct, rnd
from sparkledger.operators.rates import convert, latest_fx
from sparkledger.sources.tables import MONEY

UNITS_EPS = 0.000001


def holding_positions(positions: DataFrame, lots: DataFrame, open_accts: DataFrame, sec_list: DataFrame,
                      latest_quotes: DataFrame) -> DataFrame:
    """Live positions in open accounts valued from their live lots at the latest price."""
    lot = (live(lots).groupBy("book_id", F.col("zposition").alias("position_id"))
           .agg(F.sum("zlatestunits").alias("_units"), F.sum("zlatestcostbasis").alias("_cost")))
    pos = live(positions).select("book_id", F.col("z_pk").alias("position_id"),
                                 F.col("zaccount").alias("account_id"), F.col("zsecurity").alias("security_id"))
    acc = open_accts.select("book_id", F.col("id").alias("account_id"), F.col("name").alias("account"),
                            F.col("currency").alias("_acct_ccy"))
    sec = sec_list.select("book_id", F.col("id").alias("security_id"), F.col("name").alias("security"),
                          "ticker", F.col("currency").alias("_sec_ccy"), "asset_class")
    q = latest_quotes.select("book_id", "security_id", F.col("close").alias("price"),
                             F.col("date").alias("price_date"))
    h = (pos.join(lot, ["book_id", "position_id"]).join(acc, ["book_id", "account_id"])
         .join(sec, ["book_id", "security_id"]).where(F.abs("_units") > UNITS_EPS)
         .join(q, ["book_id", "security_id"], "left"))
    # units keep six decimals, so that the product is exact and rounded once
    mv = F.col("_units").cast("decimal(18,6)") * F.col("price")
    return h.select(
        "book_id", "position_id", "account_id", "account", "security_id", "security", "ticker",
        F.coalesce("_sec_ccy", "_acct_ccy").alias("currency"), F.col("_units").cast("decimal(18,6)").alias("units"),
        "price", "price_date", rnd(mv, 2).alias("value"), F.col("_cost").cast("decimal(18,2)").alias("cost_basis"),
        rnd(mv - F.col("_cost"), 2).alias("unrealized_gain"), "asset_class")


HOLDING_COLUMNS = ["book_id", "position_id", "account_id", "account", "security_id", "security", "ticker",
                   "currency", "units", "price", "price_date", "value", "cost_basis", "unrealized_gain",
                   "asset_class", "base_currency", "fx_rate", "value_base"]


def holdings(positions: DataFrame, latest: DataFrame, base: DataFrame) -> DataFrame:
    """Holdings with ``value_base``: the rounded value at the latest rate to the base."""
    h = latest_fx(positions, latest, base)
    return h.withColumn("value_base", rnd(F.col("value") * F.col("fx_rate"), 2)).select(*HOLDING_COLUMNS)


def _until_next(changes: DataFrame, keys: list[str], total: Column, name: str) -> DataFrame:
    """The running total after each month with a change, and the month of the next change as ``_next``."""
    months = Window.partitionBy(*keys).orderBy("_month")
    return changes.select(*keys, "_month", F.lead("_month").over(months).alias("_next"),
                          total.over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(name))


def _months(first: str, next_: str, end: str) -> Column:
    """One row per month from ``first`` up to the one before ``next_``, none after ``end``."""
    last = F.least(F.add_months(next_, -1), end)
    return F.explode(F.when(F.col(first) <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def monthly_balances(acc_view: DataFrame, tx_view: DataFrame, rates: DataFrame, base: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Every account's running cash balance at each month end of its book.

    Months run from the book's first non-scheduled transaction to the later
    of its last one and ``as_of``. Amounts are summed per account and month
    first. A balance holds from its month up to the account's next change, and
    each account's own rows are spread over those months.
    """
    tx = tx_view.where(F.col("kind") != "scheduled")
    span = tx.groupBy("book_id").agg(F.trunc(F.min("date"), "month").alias("_first"),
                                     F.trunc(F.greatest(F.max("date"), F.lit(as_of)), "month").alias("_end"))
    acc = acc_view.select("book_id", F.col("id").alias("account_id"), F.col("name").alias("account"),
                          "type", "currency", "is_investment", "is_liability").join(span, "book_id")
    opening = acc.select("book_id", "account_id", F.col("_first").alias("_month"), F.lit(0).cast(MONEY).alias("amount"))
    changes = (tx.where(F.col("date").isNotNull()).select("book_id", "account_id", F.trunc("date", "month").alias("_month"), "amount")
               .unionByName(opening).groupBy("book_id", "account_id", "_month").agg(F.sum("amount").alias("_m")))
    bal = (_until_next(changes, ["book_id", "account_id"], F.sum("_m"), "balance").join(acc, ["book_id", "account_id"])
           .withColumn("_month", _months("_month", "_next", "_end")).withColumn("balance", F.col("balance").cast(MONEY))
           .withColumn("month_end", F.last_day("_month")))
    bal = convert(bal, rates, base, "month_end", "balance", "balance_base")
    return bal.select("book_id", month_text("_month").alias("month"), "month_end", "account_id", "account",
                      "type", "currency", "is_investment", "is_liability", "balance", "base_currency",
                      "fx_rate", "balance_base")


def _account_values(open_accts: DataFrame, cash: DataFrame, hold: DataFrame, latest: DataFrame,
                    base: DataFrame) -> DataFrame:
    h = hold.groupBy("book_id", "account_id").agg(F.sum("value").alias("_sec"),
                                                  F.sum("value_base").alias("_sec_base"))
    a = (open_accts.select("book_id", F.col("id").alias("account_id"), F.col("name").alias("account"),
                           "type", "currency", "is_liability")
         .join(cash, ["book_id", "account_id"], "left").join(h, ["book_id", "account_id"], "left"))
    a = latest_fx(a, latest, base)
    return a.select("book_id", "account_id", "account", "type", "currency", "is_liability",
                    F.coalesce("cash", F.lit(0)).alias("cash"), F.coalesce("_sec", F.lit(0)).alias("securities"),
                    F.coalesce("_sec_base", F.lit(0)).alias("securities_base"), F.col("fx_rate").alias("fx"))


def net_worth_by_account(open_accts, cash, hold, latest, base) -> DataFrame:
    """Each open account's current cash, securities and total, and the total in the base.

    ``total`` adds amounts in security currencies to cash in the account's,
    as stored; only ``total_base`` is converted.
    """
    a = _account_values(open_accts, cash, hold, latest, base)
    a = a.where((F.abs("cash") + F.abs("securities")) > 0.005)
    return a.select("book_id", "account_id", "account", "type", "currency", rnd("cash", 2).alias("cash"),
                    rnd("securities", 2).alias("securities"),
                    rnd(F.col("cash") + F.col("securities"), 2).alias("total"),
                    rnd(F.col("cash") * F.col("fx") + F.col("securities_base"), 0).alias("total_base"))


def net_worth_by_type(open_accts, cash, hold, latest, base) -> DataFrame:
    """Base-currency totals per account type, then assets, liabilities and net worth.

    Accounts are split by the sign of their value, not the liability flag.
    The three summary rows appear for every book with open accounts.
    """
    a = _account_values(open_accts, cash, hold, latest, base)
    a = a.select("book_id", "type", (F.col("cash") * F.col("fx") + F.col("securities_base")).alias("v"))
    by_type = a.groupBy("book_id", "type").agg(F.lit(0).alias("rank"), F.count(F.lit(1)).alias("accounts"),
                                               F.sum("v").alias("_t"))
    pos, neg = F.col("v") > 0, F.col("v") < 0
    s = a.groupBy("book_id").agg(
        F.count(F.when(pos, 1)).alias("_na"), F.sum(F.when(pos, F.col("v"))).alias("_ta"),
        F.count(F.when(neg, 1)).alias("_nl"), F.sum(F.when(neg, F.col("v"))).alias("_tl"),
        F.count(F.lit(1)).alias("_nn"), F.sum("v").alias("_tn"))
    rows = F.array(F.struct(F.lit("ASSETS").alias("type"), F.lit(1).alias("rank"), F.col("_na").alias("accounts"),
                            F.col("_ta").alias("_t")),
                   F.struct(F.lit("LIABILITIES").alias("type"), F.lit(2).alias("rank"),
                            F.col("_nl").alias("accounts"), F.col("_tl").alias("_t")),
                   F.struct(F.lit("NET WORTH").alias("type"), F.lit(3).alias("rank"),
                            F.col("_nn").alias("accounts"), F.col("_tn").alias("_t")))
    summary = s.select("book_id", F.inline(rows))
    out = by_type.unionByName(summary)
    return out.select("book_id", "type", F.col("rank").cast("int").alias("rank"),
                      F.col("accounts").cast("long").alias("accounts"), rnd("_t", 0).alias("total_base"))


def currency_exposure(open_accts, tx_cash, hold, latest, base) -> DataFrame:
    """Current wealth per currency: cash under the account currency, securities under the holding's."""
    cash = (tx_cash.join(open_accts.select("book_id", F.col("id").alias("account_id"), "currency"),
                         ["book_id", "account_id"])
            .groupBy("book_id", "currency").agg(F.sum("cash").alias("_amount")))
    cash = latest_fx(cash, latest, base).select(
        "book_id", "currency", F.col("_amount").alias("_cash"), F.lit(None).cast("decimal(28,2)").alias("_sec"),
        (F.col("_amount") * F.col("fx_rate")).alias("_base"))
    sec = hold.groupBy("book_id", "currency").agg(
        F.lit(None).cast("decimal(28,2)").alias("_cash"), F.sum("value").alias("_sec"),
        F.sum("value_base").alias("_base"))
    parts = cash.unionByName(sec)
    by = parts.groupBy("book_id", "currency").agg(
        F.coalesce(F.sum("_cash"), F.lit(0)).alias("_cash"), F.coalesce(F.sum("_sec"), F.lit(0)).alias("_sec"),
        F.sum("_base").alias("_base"))
    total = F.sum("_base").over(Window.partitionBy("book_id"))
    return by.select("book_id", "currency", rnd("_cash", 2).alias("cash"), rnd("_sec", 2).alias("securities"),
                     rnd("_base", 0).alias("total_base"), pct(F.col("_base"), total, 1).alias("share_pct"))


def net_worth_history(balances: DataFrame, open_accts: DataFrame, inv: DataFrame, sec_list: DataFrame,
                      price_quotes: DataFrame, rates: DataFrame, base: DataFrame, start: dt.date) -> DataFrame:
    """Month-end net worth in the base currency from ``start``'s month on.

    Cash is the month-end balance of open accounts. Securities are rebuilt
    from trade units: a position's units hold from one trade to the next and
    are spread over the months between, valued at the last live quote stamped
    before the next month (no later fallback) and converted at month end.
    """
    start_month = start.replace(day=1)
    bal = balances.withColumn("_month", F.trunc("month_end", "month"))
    months = bal.select("book_id", "_month", "month_end").distinct()
    opened = open_accts.select("book_id", F.col("id").alias("account_id"))
    cash = (bal.join(opened, ["book_id", "account_id"]).groupBy("book_id", "_month")
            .agg(F.sum("balance_base").alias("_cash")))
    sec = sec_list.select("book_id", F.col("id").alias("security_id"), F.col("currency").alias("_sec_ccy"))
    moves = (inv.where(F.col("security_id").isNotNull() & F.col("units").isNotNull() & (F.col("units") != 0))
             .join(sec, ["book_id", "security_id"])
             .select("book_id", "account_id", "security_id", F.coalesce("_sec_ccy", "currency").alias("currency"),
                     F.trunc("date", "month").alias("_month"), "units")
             .groupBy("book_id", "account_id", "security_id", "currency", "_month")
             .agg(F.sum("units").alias("_moved")))
    keys = ["book_id", "account_id", "security_id", "currency"]
    end = months.groupBy("book_id").agg(F.max("_month").alias("_end"))
    cells = (_until_next(moves, keys, F.sum("_moved"), "_units").where(F.abs("_units") > UNITS_EPS).join(end, "book_id")
             .withColumn("_month", F.greatest("_month", F.lit(start_month)))
             .withColumn("_month", _months("_month", "_next", "_end")).withColumn("month_end", F.last_day("_month")))
    q = (live(price_quotes).where(F.col("zclosingprice").isNotNull())
         .select("book_id", F.col("zsecurity").alias("security_id"),
                 F.trunc(epoch_date("zquotedate"), "month").alias("_qmonth"),
                 "zquotedate", "z_pk", "zclosingprice")
         .groupBy("book_id", "security_id", "_qmonth")
         .agg(F.max_by("zclosingprice", F.struct("zquotedate", "z_pk")).alias("_price")))
    cells = asof_lookup(cells, q, [F.col("book_id"), F.col("security_id")], ["book_id", "security_id"],
                        F.col("_month"), "_qmonth", "_price", "_price", fallback_earliest=False)
    cells = cells.withColumn("_value", F.col("_units") * F.col("_price"))
    cells = convert(cells, rates, base, "month_end", None)
    secv = (cells.groupBy("book_id", "_month")
            .agg(F.sum(F.col("_value") * F.col("fx_rate")).alias("_sec")))
    out = (months.where(F.col("_month") >= F.lit(start_month)).join(cash, ["book_id", "_month"], "left")
           .join(secv, ["book_id", "_month"], "left")
           .withColumn("_sec", F.coalesce("_sec", F.lit(0))))
    return out.select("book_id", month_text("_month").alias("month"), rnd("_cash", 0).alias("cash_base"),
                      rnd("_sec", 0).alias("securities_base"),
                      rnd(F.col("_cash") + F.col("_sec"), 0).alias("net_worth_base"))


def net_worth_change(history: DataFrame) -> DataFrame:
    """The last month's net worth minus the first month's, per book."""
    h = history.groupBy("book_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.min_by("net_worth_base", "month").alias("start_base"), F.max_by("net_worth_base", "month").alias("end_base"))
    return h.select("book_id", "first_month", "last_month", "start_base", "end_base",
                    (F.col("end_base") - F.col("start_base")).cast("decimal(18,0)").alias("change_base"))
