"""Exchange rates per book, and conversion of amounts into each book's base.

The rate table of a book is built in layers, each only filling pairs and
dates that are still empty:

1. the provider series chosen for each pair the book needs, and the book's
   own stored quotes (an inverted quote beats a direct one);
2. inverse rates for reverse pairs (``<source>-derived``);
3. cross rates between two currencies through the book's base, same date
   only (``cross-derived``).

Provider series are shared by all books; the book-keyed table is what the
as-of conversion reads. Everything is joins, anti-joins and aggregates keyed
by ``(book_id, from_ccy, to_ccy, date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.asof import asof_lookup
from sparkledger.functions.core import RATE, bound, epoch_date, live, rnd
from sparkledger.operators.entities import BASE_CURRENCY_SQL
from sparkledger.operators.normalize import LEDGER_CTES_SQL
from sparkledger.sources.rate_payloads import PARSE_CHART_RATES_SQL, PARSE_DAILY_RATES_SQL, READ_RATE_CSV_SQL

RATE_COLUMNS = ["book_id", "from_ccy", "to_ccy", "date", "rate", "source"]
STALE_DAYS = 30
# Provider order when no preference is stated: (provider, must be fresh).
DEFAULT_PROVIDER_ORDER = [("frankfurter", True), ("yahoo", True), ("frankfurter", False), ("yahoo", False)]


def _missing_in(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``df`` whose book, pair and date have no row in ``existing`` (NULL codes match NULL)."""
    keys = ["book_id", "from_ccy", "to_ccy", "date"]
    ex = existing.select(*[F.col(k).alias(f"_ex_{k}") for k in keys])
    cond = [df[k].eqNullSafe(ex[f"_ex_{k}"]) for k in keys]
    return df.join(ex, cond, "left_anti")


def _inverse(rate):
    return F.round(F.lit(1).cast("decimal(1,0)") / rate, 12).try_cast(RATE)


def book_rate_candidates(fx_quotes: DataFrame) -> DataFrame:
    """The book's own quotes in both directions, with their precedence.

    ``_prio`` is 1 for an inverted quote and 2 for a direct one (lower wins);
    ``_pk`` breaks ties (higher wins).
    """
    q = live(fx_quotes)
    auto, manual = F.col("zexchangerate"), F.col("zmanualexchangerate")
    rate = F.when(auto.isNull() | (auto == 0), manual).otherwise(auto)
    q = q.select("book_id", "zfromcurrency", "ztocurrency", epoch_date("zquotedate").alias("date"),
                 rate.alias("rate"), "z_pk").where(F.col("rate") > 0)
    direct = q.select("book_id", F.col("zfromcurrency").alias("from_ccy"),
                      F.col("ztocurrency").alias("to_ccy"), "date", F.col("rate").cast(RATE).alias("rate"),
                      F.lit(2).alias("_prio"), F.col("z_pk").alias("_pk"))
    inverted = q.select("book_id", F.col("ztocurrency").alias("from_ccy"),
                        F.col("zfromcurrency").alias("to_ccy"), "date", _inverse(F.col("rate")).alias("rate"),
                        F.lit(1).alias("_prio"), F.col("z_pk").alias("_pk"))
    return direct.unionByName(inverted).withColumn("source", F.lit("book"))


def _best(cands: DataFrame) -> DataFrame:
    """One row per book, pair and date: lowest ``_prio``, then highest ``_pk``."""
    return (cands.groupBy("book_id", "from_ccy", "to_ccy", "date")
            .agg(F.max_by(F.struct("rate", "source"), F.struct(-F.col("_prio"), F.col("_pk"))).alias("_w"))
            .select("book_id", "from_ccy", "to_ccy", "date", F.col("_w.rate").alias("rate"),
                    F.col("_w.source").alias("source")))


def book_rates(fx_quotes: DataFrame) -> DataFrame:
    """The book's own quotes as dated rates in both directions (source ``book``)."""
    return _best(book_rate_candidates(fx_quotes))


def required_rates(acc_view: DataFrame, holding_positions: DataFrame, tx_view: DataFrame,
                   base: DataFrame, as_of: dt.date) -> DataFrame:
    """Pairs a book needs converted into its base, and from which date.

    Currencies of its accounts (closed too) and holdings other than the
    base. Needed from the first non-scheduled transaction, or a year before
    ``as_of`` when there is none.
    """
    from sparkledger.functions.core import add_months
    ccy = (acc_view.select("book_id", F.col("currency").alias("from_ccy"))
           .union(holding_positions.select("book_id", F.col("currency").alias("from_ccy")))
           .where(F.col("from_ccy").isNotNull()).distinct())
    b = base.where(F.col("base_currency").isNotNull()).select("book_id", F.col("base_currency").alias("to_ccy"))
    first = (tx_view.where(F.col("kind") != "scheduled").groupBy("book_id")
             .agg(F.min("date").alias("_first")))
    out = ccy.join(b, "book_id").where(F.col("from_ccy") != F.col("to_ccy")).join(first, "book_id", "left")
    return out.select("book_id", "from_ccy", "to_ccy",
                      F.coalesce("_first", F.lit(add_months(as_of, -12))).alias("since"))


def select_rate_series(required: DataFrame, series: DataFrame, as_of: dt.date,
                       preferences: dict[str, str] | None = None) -> DataFrame:
    """Pick one provider series per required pair.

    ``preferences`` maps ``"FROM/TO"`` to ``frankfurter``, ``yahoo``, ``csv``
    (used whatever its age) or ``book`` (no series). Without one, the order
    is fresh daily rates, fresh chart quotes, stale daily, stale chart; CSV
    is never chosen by default. Stale means ending more than 30 days before
    ``as_of``.
    """
    stale_before = as_of - dt.timedelta(days=STALE_DAYS)
    summary = series.groupBy("from_ccy", "to_ccy", "provider").agg(F.max("date").alias("last_date"))
    summary = summary.withColumn("_fresh", F.col("last_date") >= F.lit(stale_before))
    prefs = preferences or {}
    if prefs:
        pmap = F.create_map(*[x for k, v in prefs.items() for x in (F.lit(k), F.lit(v))])
        pref = F.try_element_at(pmap, F.concat("from_ccy", F.lit("/"), "to_ccy"))
    else:
        pref = F.lit(None).cast("string")
    req = required.select("book_id", "from_ccy", "to_ccy", pref.alias("_pref"))
    default_rank = F.lit(None).cast("int")
    for i, (prov, fresh) in reversed(list(enumerate(DEFAULT_PROVIDER_ORDER))):
        default_rank = F.when((F.col("provider") == prov) & (F.col("_fresh") == fresh), F.lit(i + 1)) \
            .otherwise(default_rank)
    rank = (F.when(F.col("_pref").isNull(), default_rank)
            .when(F.col("_pref") == F.col("provider"), F.lit(0)))
    cands = (req.join(summary, ["from_ccy", "to_ccy"]).withColumn("_rank", rank)
             .where(F.col("_rank").isNotNull())
             .groupBy("book_id", "from_ccy", "to_ccy")
             .agg(F.min_by(F.struct("provider", "last_date", "_fresh"), "_rank").alias("_w")))
    out = req.join(cands, ["book_id", "from_ccy", "to_ccy"], "left")
    return out.select("book_id", "from_ccy", "to_ccy", F.col("_w.provider").alias("provider"),
                      F.col("_w.last_date").alias("last_date"),
                      F.when(F.col("_w.provider").isNotNull(),
                             F.when(F.col("_w._fresh"), "fresh").otherwise("stale")).alias("state"))


def provider_rows(selected: DataFrame, series: DataFrame) -> DataFrame:
    """The chosen provider series copied to each book that needs the pair.

    There are few pairs but many books: copies are made where the books are, so
    that no task makes all those of a pair. The series do not grow with the books.
    """
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = (selected.where(F.col("provider").isNotNull()).select("book_id", "from_ccy", "to_ccy", "provider")
              .repartition(tasks, "book_id", "from_ccy", "to_ccy"))
    return chosen.join(F.broadcast(series), ["from_ccy", "to_ccy", "provider"]).select(*RATE_COLUMNS)


def primary_rates(providers: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Provider rows and book quotes merged: provider, then inverted, then direct quote.

    ``providers`` has one row per book, pair and date. Only the quotes, which are
    few, are compared with each other and looked up among them.
    """
    quotes = book_rates(fx_quotes)
    keys = [F.col(k).alias(f"_q_{k}") for k in RATE_COLUMNS[:4]]
    quoted = quotes.select(*keys)
    same = [providers[k].eqNullSafe(quoted[f"_q_{k}"]) for k in RATE_COLUMNS[:4]]
    return providers.unionByName(_missing_in(quotes, providers.join(quoted, same, "left_semi")))


def _by_day(rates: DataFrame) -> DataFrame:
    """One row per book and date with all its rates in ``_day``: what is derived from them needs no other rates."""
    return rates.groupBy("book_id", "date").agg(F.collect_list(F.struct("from_ccy", "to_ccy", "rate", "source")).alias("_day"))


def _absent(derived: Column, day: Column) -> Column:
    """The derived rates that fit the rate column and whose pair has no rate that day (NULL codes match NULL)."""
    known = lambda r: F.exists(day, lambda x: x["from_ccy"].eqNullSafe(r["from_ccy"]) & x["to_ccy"].eqNullSafe(r["to_ccy"]))
    return F.filter(derived, lambda r: r["rate"].isNotNull() & ~known(r))


def _rate(from_ccy: Column, to_ccy: Column, rate: Column, source: Column) -> Column:
    return F.struct(from_ccy.alias("from_ccy"), to_ccy.alias("to_ccy"), rate.alias("rate"), source.alias("source"))


def _inverses(day: Column) -> Column:
    inverse = lambda r: _rate(r["to_ccy"], r["from_ccy"], _inverse(r["rate"]), F.concat(r["source"], F.lit("-derived")))
    return _absent(F.transform(F.filter(day, lambda r: r["rate"] > 0), inverse), day)


def _crosses(day: Column) -> Column:
    """Rates through ``base_currency``; a rate without a date meets no other."""
    def pairs(to_base: Column) -> Column:
        cross = lambda a, b: _rate(a["from_ccy"], b["from_ccy"], F.round(a["rate"] / b["rate"], 12).try_cast(RATE), F.lit("cross-derived"))
        return F.flatten(F.transform(to_base, lambda a: F.transform(
            F.filter(to_base, lambda b: (a["from_ccy"] != b["from_ccy"]) & (b["rate"] > 0)), lambda b: cross(a, b))))

    return _absent(bound(F.filter(day, lambda r: (r["to_ccy"] == F.col("base_currency")) & F.col("date").isNotNull()), pairs), day)


def inverse_rates(primary: DataFrame) -> DataFrame:
    """Reverse-direction rows where the reverse pair has no row on that date.

    An inverse that does not fit the rate column is left out.
    """
    return _by_day(primary).select("book_id", "date", F.inline(_inverses(F.col("_day")))).select(*RATE_COLUMNS)


def cross_rates(rates: DataFrame, base: DataFrame) -> DataFrame:
    """A to B = (A to base) / (B to base) on the same date, where A to B is missing.

    One hop, through the book's own base only. A rate that does not fit the
    rate column is left out.
    """
    days = _by_day(rates).join(base.select("book_id", "base_currency"), "book_id")
    return days.select("book_id", "date", F.inline(_crosses(F.col("_day")))).select(*RATE_COLUMNS)


def merge_rates(providers: DataFrame, fx_quotes: DataFrame, base: DataFrame) -> DataFrame:
    """One rate per book, pair and date: primary rows, then inverses, then crosses."""
    return derive_rates(primary_rates(providers, fx_quotes), base)


def derive_rates(primary: DataFrame, base: DataFrame) -> DataFrame:
    """Primary rows plus inverse rows, plus cross rows through each book's base."""
    days = _by_day(primary).join(base.select("book_id", "base_currency"), "book_id", "left")
    with_inverse = F.concat("_day", _inverses(F.col("_day")))
    merged = days.select("book_id", "date", F.inline(bound(with_inverse, lambda day: F.concat(day, _crosses(day)))))
    return merged.where(F.col("rate") > 0).select(*RATE_COLUMNS)


def latest_rates(rates: DataFrame) -> DataFrame:
    """The last-dated row per book and pair, not capped at any date."""
    return (rates.groupBy("book_id", "from_ccy", "to_ccy")
            .agg(F.max_by(F.struct("date", "rate", "source"), "date").alias("_w"))
            .select("book_id", "from_ccy", "to_ccy", "_w.date", "_w.rate", "_w.source"))


def rate_coverage(rates: DataFrame) -> DataFrame:
    """Per book, pair and source: first and last date and the number of dates.

    A pair with an unknown (NULL) code has a NULL pair text; such rows of a
    book and source form one group.
    """
    pair = F.concat("from_ccy", F.lit("/"), "to_ccy").alias("pair")
    return (rates.groupBy("book_id", pair, "source")
            .agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("days"))
            .select("book_id", "pair", "source", "first", "last", "days"))


def compare_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per book and pair, how many dates have the same rate and source in two rate tables, or differ.

    ``changed`` dates are in both, ``added`` only in ``after``, ``lost`` only in
    ``before``. Unknown (NULL) codes are equal to each other.
    """
    keys = ["book_id", "from_ccy", "to_ccy", "date"]
    old = before.select(*keys, F.struct("rate", "source").alias("old"), F.lit(None).cast("struct<rate:decimal(19,12),source:string>").alias("new"))
    new = after.select(*keys, F.lit(None).cast("struct<rate:decimal(19,12),source:string>").alias("old"), F.struct("rate", "source").alias("new"))
    days = old.unionByName(new).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    equal = F.col("old.rate").eqNullSafe(F.col("new.rate")) & F.col("old.source").eqNullSafe(F.col("new.source"))
    return days.groupBy("book_id", "from_ccy", "to_ccy").agg(
        F.count_if(both & equal).alias("same"), F.count_if(both & ~equal).alias("changed"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("lost"))


def convert(facts: DataFrame, rates: DataFrame, base: DataFrame, date_col: str, amount_col: str | None,
            out_amount: str | None = None, fallback_earliest: bool = True) -> DataFrame:
    """Add ``base_currency`` and ``fx_rate`` (and a rounded base amount) as of ``date_col``.

    The rate is 1 in the base currency; else the pair's rate of the latest
    date on or before the fact's date; else (with ``fallback_earliest``) the
    pair's earliest rate; else NULL. Rows already in the base currency skip
    the lookup.
    """
    f = facts.join(base.select("book_id", "base_currency"), "book_id", "left")
    same = F.col("currency") == F.col("base_currency")
    into_base = rates.join(base.select("book_id", F.col("base_currency").alias("to_ccy")), ["book_id", "to_ccy"], "left_semi")
    f = asof_lookup(
        f, into_base.select("book_id", "from_ccy", "to_ccy", "date", "rate"),
        [F.col("book_id"), F.when(~same, F.col("currency")), F.col("base_currency")],
        ["book_id", "from_ccy", "to_ccy"], F.col(date_col), "date", "rate", "_fx", fallback_earliest)
    f = f.withColumn("fx_rate", F.when(same, F.lit(1).cast(RATE)).otherwise(F.col("_fx").cast(RATE))).drop("_fx")
    if amount_col:
        f = f.withColumn(out_amount or f"{amount_col}_base", rnd(F.col(amount_col) * F.col("fx_rate"), 2))
    return f


def unconverted_lines(lines: DataFrame, rates: DataFrame, base: DataFrame) -> DataFrame:
    """Per book, the number ``n`` of lines that ``convert`` leaves without a base amount.

    Those are lines without an amount and, in a foreign currency, lines
    without a date or whose currency has no rate into the base at all. So
    lines are counted per currency and no line looks up its rate.
    """
    counts = lines.groupBy("book_id", "currency").agg(
        F.count("*").alias("_lines"), F.count_if(F.col("amount").isNull()).alias("_no_amount"),
        F.count_if(F.col("amount").isNull() | F.col("date").isNull()).alias("_incomplete"))
    priced = rates.select("book_id", F.col("from_ccy").alias("currency"), F.col("to_ccy").alias("base_currency"),
                          F.lit(True).alias("_priced")).distinct()
    n = (F.when(F.col("currency") == F.col("base_currency"), F.col("_no_amount"))
         .when(F.col("_priced"), F.col("_incomplete")).otherwise(F.col("_lines")))
    return (counts.join(base.select("book_id", "base_currency"), "book_id", "left")
            .join(priced, ["book_id", "currency", "base_currency"], "left").groupBy("book_id").agg(F.sum(n).alias("n")))


def latest_fx(facts: DataFrame, latest: DataFrame, base: DataFrame, ccy_col: str = "currency") -> DataFrame:
    """Add ``base_currency`` and ``fx_rate`` at the latest rate (1 in the base)."""
    f = facts.join(base.select("book_id", "base_currency"), "book_id", "left")
    lr = latest.select("book_id", F.col("from_ccy").alias("_from"), F.col("to_ccy").alias("base_currency"),
                       F.col("rate").alias("_lr"))
    f = f.withColumn("_from", F.col(ccy_col)).join(lr, ["book_id", "_from", "base_currency"], "left")
    same = F.col(ccy_col) == F.col("base_currency")
    return f.withColumn("fx_rate", F.when(same, F.lit(1).cast(RATE)).otherwise(F.col("_lr"))).drop("_from", "_lr")


def transaction_rates(splits_base: DataFrame) -> DataFrame:
    """One rate per transaction: the highest non-null rate among its lines."""
    return splits_base.groupBy("book_id", "transaction_id").agg(F.max("fx_rate").alias("fx_rate"))


# Reference SQL (DuckDB, over fx_quotes under its own name) for the book's
# own rates, written from their definition. The inverse is computed exactly
# in integers: 1 / rate to 12 decimals, rounded half away from zero.
BOOK_RATES_SQL = """
WITH q AS (
  SELECT book_id, zfromcurrency AS f, ztocurrency AS t, z_pk,
         DATE '2001-01-01' + CAST(floor(zquotedate / 86400) AS INTEGER) AS date,
         CASE WHEN zexchangerate IS NULL OR zexchangerate = 0 THEN zmanualexchangerate ELSE zexchangerate END AS rate
  FROM fx_quotes WHERE z_deletioncount = 0
),
g AS (SELECT *, CAST(rate * 1000000000000 AS HUGEINT) AS r FROM q WHERE rate > 0),
c AS (
  SELECT book_id, f AS from_ccy, t AS to_ccy, date, CAST(rate AS DECIMAL(19, 12)) AS rate, 2 AS prio, z_pk FROM g
  UNION ALL
  SELECT book_id, t, f, date,
         CAST(CAST((2 * CAST('1000000000000000000000000' AS HUGEINT) + r) // (2 * r) AS DECIMAL(38, 0))
              * CAST('0.000000000001' AS DECIMAL(13, 12)) AS DECIMAL(19, 12)), 1, z_pk
  FROM g
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, from_ccy, to_ccy, date ORDER BY prio, z_pk DESC) AS rn FROM c
)
SELECT book_id, from_ccy, to_ccy, date, rate, 'book' AS source FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB, over the raw tables under their own names) for the
# pairs each book needs, at the default reporting day 2026-09-06.
REQUIRED_RATES_SQL = LEDGER_CTES_SQL + """,
base AS (""" + BASE_CURRENCY_SQL + """),
lot AS (SELECT book_id, zposition, sum(zlatestunits) AS u FROM lots WHERE z_deletioncount = 0 GROUP BY 1, 2),
hold AS (
  SELECT p.book_id, coalesce(s.zcurrency, a.currency) AS currency
  FROM positions p JOIN lot ON lot.book_id = p.book_id AND lot.zposition = p.z_pk
  JOIN acct a ON a.book_id = p.book_id AND a.id = p.zaccount AND a.closed = 0
  JOIN securities s ON s.book_id = p.book_id AND s.z_pk = p.zsecurity AND s.z_deletioncount = 0
  WHERE p.z_deletioncount = 0 AND abs(lot.u) > 0.000001
),
ccy AS (SELECT book_id, currency FROM acct UNION SELECT book_id, currency FROM hold),
first AS (SELECT book_id, min(date) AS d FROM tx WHERE kind <> 'scheduled' GROUP BY book_id)
SELECT c.book_id, c.currency AS from_ccy, b.base_currency AS to_ccy, coalesce(f.d, DATE '2025-09-06') AS since
FROM ccy c JOIN base b ON b.book_id = c.book_id AND b.base_currency IS NOT NULL
LEFT JOIN first f ON f.book_id = c.book_id
WHERE c.currency IS NOT NULL AND c.currency <> b.base_currency
"""

# Reference SQL (DuckDB) for the series chosen per required pair, default
# order, reporting day 2026-09-06 (fresh means a last date on or after 2026-08-07).
_SERIES_SQL = ("SELECT from_ccy, to_ccy, date, rate, source, 'frankfurter' AS provider FROM (" + PARSE_DAILY_RATES_SQL
               + ") UNION ALL SELECT from_ccy, to_ccy, date, rate, source, 'yahoo' FROM (" + PARSE_CHART_RATES_SQL
               + ") UNION ALL SELECT from_ccy, to_ccy, date, rate, source, 'csv' FROM (" + READ_RATE_CSV_SQL + ")")

_SELECTED_CTES_SQL = """
WITH series AS (""" + _SERIES_SQL + """),
req AS (""" + REQUIRED_RATES_SQL + """),
summ AS (SELECT from_ccy, to_ccy, provider, max(date) AS last_date FROM series GROUP BY 1, 2, 3),
cand AS (
  SELECT *, CASE WHEN provider = 'frankfurter' AND fresh THEN 1 WHEN provider = 'yahoo' AND fresh THEN 2
                 WHEN provider = 'frankfurter' THEN 3 WHEN provider = 'yahoo' THEN 4 END AS rk
  FROM (SELECT r.book_id, r.from_ccy, r.to_ccy, s.provider, s.last_date, s.last_date >= DATE '2026-08-07' AS fresh
        FROM req r JOIN summ s ON s.from_ccy = r.from_ccy AND s.to_ccy = r.to_ccy)
),
pick AS (
  SELECT book_id, from_ccy, to_ccy, arg_min(provider, rk) AS provider, arg_min(last_date, rk) AS last_date,
         arg_min(fresh, rk) AS fresh
  FROM cand WHERE rk IS NOT NULL GROUP BY 1, 2, 3
),
sel AS (
  SELECT r.book_id, r.from_ccy, r.to_ccy, p.provider, p.last_date,
         CASE WHEN p.provider IS NULL THEN NULL WHEN p.fresh THEN 'fresh' ELSE 'stale' END AS state
  FROM req r LEFT JOIN pick p ON p.book_id = r.book_id AND p.from_ccy = r.from_ccy AND p.to_ccy = r.to_ccy
)"""

SELECT_RATE_SERIES_SQL = _SELECTED_CTES_SQL + """
SELECT book_id, from_ccy, to_ccy, provider, last_date, state FROM sel
"""

# Reference SQL (DuckDB) for the merged rate table. Quotients are computed
# exactly in integers and rounded half away from zero to 12 decimals.
MERGE_RATES_SQL = _SELECTED_CTES_SQL + """,
base AS (""" + BASE_CURRENCY_SQL + """),
prov AS (
  SELECT sel.book_id, s.from_ccy, s.to_ccy, s.date, s.rate, s.source
  FROM sel JOIN series s ON s.from_ccy = sel.from_ccy AND s.to_ccy = sel.to_ccy AND s.provider = sel.provider
),
bk AS (""" + BOOK_RATES_SQL + """),
prim AS (
  SELECT * FROM prov
  UNION ALL
  SELECT b.* FROM bk b WHERE NOT EXISTS (
    SELECT 1 FROM prov p WHERE p.book_id = b.book_id AND p.from_ccy IS NOT DISTINCT FROM b.from_ccy
      AND p.to_ccy IS NOT DISTINCT FROM b.to_ccy AND p.date = b.date)
),
inv AS (
  SELECT p.book_id, p.to_ccy AS from_ccy, p.from_ccy AS to_ccy, p.date,
         CAST(CAST((2 * CAST('1000000000000000000000000' AS HUGEINT) + CAST(p.rate * 1000000000000 AS HUGEINT))
                   // (2 * CAST(p.rate * 1000000000000 AS HUGEINT)) AS DECIMAL(38, 0))
              * CAST('0.000000000001' AS DECIMAL(13, 12)) AS DECIMAL(19, 12)) AS rate,
         p.source || '-derived' AS source
  FROM prim p WHERE p.rate > 0 AND NOT EXISTS (
    SELECT 1 FROM prim q WHERE q.book_id = p.book_id AND q.from_ccy IS NOT DISTINCT FROM p.to_ccy
      AND q.to_ccy IS NOT DISTINCT FROM p.from_ccy AND q.date = p.date)
),
wi AS (SELECT * FROM prim UNION ALL SELECT * FROM inv),
tb AS (
  SELECT w.book_id, w.date, w.from_ccy, CAST(w.rate * 1000000000000 AS HUGEINT) AS r
  FROM wi w JOIN base b ON b.book_id = w.book_id AND w.to_ccy = b.base_currency
),
crs AS (
  SELECT a.book_id, a.from_ccy, c.from_ccy AS to_ccy, a.date,
         CAST(CAST((2 * a.r * 1000000000000 + c.r) // (2 * c.r) AS DECIMAL(38, 0))
              * CAST('0.000000000001' AS DECIMAL(13, 12)) AS DECIMAL(19, 12)) AS rate,
         'cross-derived' AS source
  FROM tb a JOIN tb c ON c.book_id = a.book_id AND c.date = a.date AND c.from_ccy <> a.from_ccy
  WHERE c.r > 0 AND NOT EXISTS (
    SELECT 1 FROM wi w WHERE w.book_id = a.book_id AND w.from_ccy IS NOT DISTINCT FROM a.from_ccy
      AND w.to_ccy IS NOT DISTINCT FROM c.from_ccy AND w.date = a.date)
)
SELECT book_id, from_ccy, to_ccy, date, rate, source FROM (SELECT * FROM wi UNION ALL SELECT * FROM crs) WHERE rate > 0
"""

# Reference SQL (DuckDB) for split lines in the base currency: an as-of join
# on the merged rate table, else the pair's earliest rate.
SPLITS_IN_BASE_CTES_SQL = LEDGER_CTES_SQL + """,
rates AS (""" + MERGE_RATES_SQL + """),
base AS (""" + BASE_CURRENCY_SQL + """),
x AS (SELECT l.*, b.base_currency FROM ln l LEFT JOIN base b ON b.book_id = l.book_id),
a AS (
  SELECT x.*, r.rate AS asof_rate FROM x ASOF LEFT JOIN rates r
    ON r.book_id = x.book_id AND r.from_ccy = x.currency AND r.to_ccy = x.base_currency AND x.date >= r.date
),
e AS (SELECT book_id, from_ccy, to_ccy, arg_min(rate, date) AS first_rate FROM rates GROUP BY 1, 2, 3),
sb AS (
  SELECT a.book_id, a.id, a.transaction_id, a.date, a.account_id, a.currency, a.kind, a.category_id, a.category,
         a.category_kind, a.amount, a.is_transfer, a.excluded, a.base_currency,
         CASE WHEN a.currency = a.base_currency THEN CAST(1 AS DECIMAL(19, 12))
              ELSE coalesce(a.asof_rate, e.first_rate) END AS fx_rate
  FROM a LEFT JOIN e ON e.book_id = a.book_id AND e.from_ccy = a.currency AND e.to_ccy = a.base_currency
),
sbx AS (SELECT *, round(amount * fx_rate, 2) AS amount_base FROM sb)"""

SPLITS_IN_BASE_SQL = SPLITS_IN_BASE_CTES_SQL + """
SELECT * FROM sbx
"""

TRANSACTION_RATES_SQL = SPLITS_IN_BASE_CTES_SQL + """
SELECT book_id, transaction_id, max(fx_rate) AS fx_rate FROM sbx GROUP BY 1, 2
"""
