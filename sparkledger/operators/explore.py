"""Ad-hoc lookups: name matching, tagged lines, transfers, balances and free SQL.

Name patterns are substring matches that ignore ASCII case, the way a user
types a rough name ("visa", "groc").
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.core import icontains


def tagged_lines(splits: DataFrame, pattern: str) -> DataFrame:
    """Lines whose joined tag text matches ``pattern``; untagged lines never match."""
    return splits.where(icontains("tags", pattern)).select(
        "book_id", F.col("id").alias("line_id"), "date", "account", "payee", "category", "amount", "currency", "tags")


def transfers_between(splits: DataFrame, account: str, other: str) -> DataFrame:
    """Transfer legs from accounts matching ``account`` to accounts matching ``other``."""
    return splits.where(F.col("is_transfer") & icontains("account", account) & icontains("transfer_account", other)) \
        .select("book_id", F.col("id").alias("line_id"), "date", "account", "transfer_account", "amount", "currency")


def account_balance_history(balances: DataFrame, pattern: str, start) -> DataFrame:
    """Month-end balances of matching accounts from ``start``'s month on."""
    return balances.where(icontains("account", pattern) & (F.col("month") >= F.lit(start.strftime("%Y-%m")))).select(
        "book_id", "account_id", "month", "account", "balance", "currency", "balance_base", "base_currency")


def match_names(categories: DataFrame, payees: DataFrame, tags: DataFrame, pattern: str) -> DataFrame:
    """Distinct category paths, payee names and tag names that match ``pattern``."""
    parts = [categories.select("book_id", F.lit("category").alias("kind"), F.col("full_name").alias("name")),
             payees.select("book_id", F.lit("payee").alias("kind"), "name"),
             tags.select("book_id", F.lit("tag").alias("kind"), "name")]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.where(icontains("name", pattern)).distinct()


#: Relations that free SQL can name, and where a ledger has them.
VIEWS = {
    "q_account": "accounts", "q_category": "categories", "q_tag": "user_tags", "q_payee": "payees", "q_security": "securities",
    "q_transaction": "transactions", "q_split": "splits", "q_split_base": "splits_base", "q_quote": "daily_quotes",
    "q_quote_latest": "latest_quotes", "q_holding": "holdings", "q_investment_transaction": "investment_transactions",
    "q_account_balance_monthly": "monthly_balances", "q_scheduled": "scheduled", "fx_rate": "rates", "q_fx_latest": "latest_rates",
    "q_base_currency": "base"}


def register_views(lg, query: str) -> list[str]:
    """Temp views of the relations and raw tables that a query names; no other relation is built."""
    named = set(re.findall(r"\w+", query.lower()))
    views = {name: getattr(lg, relation) for name, relation in VIEWS.items() if name in named}
    views |= {name: table for name, table in lg.raw.items() if name in named}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def free_sql(lg, query: str, start, end) -> DataFrame:
    """Run a user query over the relations it names, with ``:start``, ``:end``, ``:as_of`` and ``:base`` bound.

    ``:base`` is the base-currency override, or NULL where each book has its
    own. The views are gone after the call, and views of the same names that
    the session had before are back.
    """
    catalog = lg.spark.catalog
    before = {t.name: lg.spark.table(t.name) for t in catalog.listTables() if t.isTemporary}
    views = register_views(lg, query)
    args = {"start": start, "end": end, "as_of": lg.as_of, "base": lg.base_override}
    try:
        return lg.spark.sql(query, args={k: v for k, v in args.items() if f":{k}" in query})
    finally:
        for name in views:
            catalog.dropTempView(name)
            if name in before:
                before[name].createOrReplaceTempView(name)
