"""Book registry: entity numbers, base currency and acceptance of each book.

Entity numbers (``z_ent``) differ between books and app versions, so every
book's numbers are read from its own ``book_meta`` rows by entity name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.core import live

# Roles the ledger needs: (role, entity name in book_meta, required).
ROLES = [
    ("cashflow", "CashFlowTransaction", True),
    ("scheduled", "SmartCashFlowTransaction", False),
    ("investment", "InvestmentTransaction", True),
    ("category", "CategoryTag", True),
    ("user_tag", "UserTag", True),
]
# Entity names whose absence rejects a book, in the order they are reported.
REQUIRED_ENTITIES = sorted(name for _, name, req in ROLES if req)


def entity_map(book_meta: DataFrame) -> DataFrame:
    """One row per book: ``book_id`` and ``ent_<role>`` (NULL when absent)."""
    ents = book_meta.where(F.col("section") == "entity")
    return ents.groupBy("book_id").agg(*[
        F.max(F.when(F.col("z_name") == name, F.col("z_ent"))).alias(f"ent_{role}")
        for role, name, _ in ROLES])


def resolve_entities(book_meta: DataFrame) -> DataFrame:
    """One row per book and role with its entity number and completeness."""
    books = book_meta.select("book_id").distinct()
    m = books.join(entity_map(book_meta), "book_id", "left")
    complete = F.lit(True)
    for role, _, req in ROLES:
        if req:
            complete = complete & F.col(f"ent_{role}").isNotNull()
    rows = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"ent_{role}").alias("z_ent"),
                              F.lit(req).alias("required")) for role, _, req in ROLES])
    return (m.select("book_id", complete.alias("complete"), F.inline(rows))
            .select("book_id", "role", "z_ent", "required", "complete"))


def base_currency(book_meta: DataFrame, accounts: DataFrame, override: str | None = None) -> DataFrame:
    """The base currency of every book in ``book_meta`` or ``accounts``.

    An override wins; else the non-empty ``homeCurrencyCode`` property; else
    the currency held by the most live accounts (closed ones count), ties to
    the code that sorts first; else NULL. ``source`` names the rule used.
    """
    books = book_meta.select("book_id").union(accounts.select("book_id")).distinct()
    if override is not None:
        return books.select("book_id", F.lit(override).alias("base_currency"),
                            F.lit("override").alias("source"))
    prop = (book_meta.where((F.col("section") == "property") & (F.col("z_name") == "homeCurrencyCode")
                            & F.col("z_stringvalue").isNotNull() & (F.col("z_stringvalue") != ""))
            .groupBy("book_id").agg(F.min("z_stringvalue").alias("_prop")))
    counts = (live(accounts).where(F.col("zcurrency").isNotNull())
              .groupBy("book_id", "zcurrency").count())
    common = counts.groupBy("book_id").agg(
        F.min_by("zcurrency", F.struct(-F.col("count"), F.col("zcurrency"))).alias("_common"))
    out = books.join(prop, "book_id", "left").join(common, "book_id", "left")
    return out.select(
        "book_id", F.coalesce("_prop", "_common").alias("base_currency"),
        F.when(F.col("_prop").isNotNull(), "property")
         .when(F.col("_common").isNotNull(), "accounts").alias("source"))


def connect_books(book_meta: DataFrame, accounts: DataFrame, txns: DataFrame,
                  base: DataFrame) -> DataFrame:
    """Accept or reject every landed book, with a reason, base and row counts.

    A book with no account row is rejected with ``no accounts``; one missing a
    required entity is rejected naming the absent entities; the rest are ok.
    """
    books = book_meta.select("book_id").union(accounts.select("book_id")).distinct()
    ents = entity_map(book_meta)
    any_acct = accounts.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("z_deletioncount") == 0, 1)).alias("accounts"))
    tx = (live(txns).join(ents, "book_id")
          .where((F.col("z_ent") == F.col("ent_cashflow")) | (F.col("z_ent") == F.col("ent_investment")))
          .groupBy("book_id").agg(F.count(F.lit(1)).alias("_tx")))
    present = (book_meta.where((F.col("section") == "entity") & F.col("z_name").isin(*REQUIRED_ENTITIES))
               .groupBy("book_id").agg(F.collect_set("z_name").alias("_present")))
    missing = F.array_except(F.array(*map(F.lit, REQUIRED_ENTITIES)), F.coalesce("_present", F.array().cast("array<string>")))
    out = (books.join(present, "book_id", "left").join(any_acct, "book_id", "left")
           .join(tx, "book_id", "left").join(base.select("book_id", "base_currency"), "book_id", "left"))
    has_acct = F.coalesce(F.col("_rows"), F.lit(0)) > 0
    status = F.when(~has_acct | (F.size(missing) > 0), "rejected").otherwise("ok")
    reason = (F.when(~has_acct, "no accounts")
              .when(F.size(missing) > 0, F.concat(F.lit("missing entity: "), F.array_join(missing, ", "))))
    return out.select(
        "book_id", status.alias("status"), reason.alias("reason"), "base_currency",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.when(has_acct, F.coalesce("_tx", F.lit(0))).otherwise(0).cast("long").alias("transactions"))


# Reference SQL (DuckDB, over the raw tables under their own names) for the
# base currency without an override, written from its definition.
BASE_CURRENCY_SQL = """
WITH bk AS (SELECT book_id FROM book_meta UNION SELECT book_id FROM accounts),
prop AS (
  SELECT book_id, max(z_stringvalue) AS v FROM book_meta
  WHERE section = 'property' AND z_name = 'homeCurrencyCode' AND z_stringvalue IS NOT NULL AND z_stringvalue <> ''
  GROUP BY book_id
),
cnt AS (
  SELECT book_id, zcurrency, count(*) AS n FROM accounts
  WHERE z_deletioncount = 0 AND zcurrency IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT book_id, zcurrency FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, zcurrency) AS rn FROM cnt) WHERE rn = 1
)
SELECT bk.book_id, coalesce(prop.v, top.zcurrency) AS base_currency,
       CASE WHEN prop.v IS NOT NULL THEN 'property' WHEN top.zcurrency IS NOT NULL THEN 'accounts' END AS source
FROM bk LEFT JOIN prop ON prop.book_id = bk.book_id LEFT JOIN top ON top.book_id = bk.book_id
"""
