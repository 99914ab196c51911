"""Parsers for landed exchange-rate provider responses.

A payload row holds one provider response: a daily-rates JSON document
(``frankfurter``), a chart-quote JSON document (``yahoo``) or a CSV file
(``csv``). Each parser turns its payloads into one rate per pair and date:
when payloads overlap, the latest fetch wins, then the higher payload id.
Malformed content yields no rows and never fails the job.

Everything is parsed with Spark's JSON and string functions on executors;
the payload table is read once and split by provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.core import RATE

SERIES_COLUMNS = ["from_ccy", "to_ccy", "date", "rate", "source"]
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUM = "decimal(38,18)"


def _utc_day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def _latest_per_day(cands: DataFrame, order: list[str]) -> DataFrame:
    """One row per pair and date: the candidate with the greatest ``order`` key.

    Rates too large for the rate column are left out.
    """
    return (cands.where("rate is not null").groupBy("from_ccy", "to_ccy", "date")
            .agg(F.max_by(F.struct("rate", "source"), F.struct(*order)).alias("_w"))
            .select("from_ccy", "to_ccy", "date", F.col("_w.rate").alias("rate"),
                    F.col("_w.source").alias("source")))


def daily_values(payloads: DataFrame) -> DataFrame:
    """The rates of each daily-rate payload, one per pair and date."""
    p = payloads.where(F.col("provider") == "frankfurter")
    doc = F.from_json("body", "struct<rates: map<string, map<string, string>>>")
    days = p.select("payload_id", "fetched_at", "from_ccy",
                    F.explode(doc.getField("rates")).alias("_day", "_codes"))
    vals = days.select("payload_id", "fetched_at", "from_ccy", "_day",
                       F.explode("_codes").alias("to_ccy", "_value"))
    num = F.expr(f"try_cast(_value AS {_NUM})")
    return (vals.where(F.col("_day").rlike(_ISO_DATE))
             .select("payload_id", "fetched_at", "from_ccy", "to_ccy",
                     F.expr("try_to_date(_day)").alias("date"), num.alias("_num"))
             .where(F.col("date").isNotNull() & (F.col("_num") > 0))
             .select("payload_id", "fetched_at", "from_ccy", "to_ccy", "date",
                     F.round("_num", 12).try_cast(RATE).alias("rate"), F.lit("frankfurter").alias("source")))


def parse_daily_rates(payloads: DataFrame) -> DataFrame:
    """Daily-rate JSON: ``rates.{date}.{code}`` becomes one row per pair and date.

    The pair is the payload's ``from_ccy`` to the inner code. Null and
    non-positive values are dropped; rates are rounded to 12 decimals.
    """
    return _latest_per_day(daily_values(payloads), ["fetched_at", "payload_id"])


def chart_values(payloads: DataFrame) -> DataFrame:
    """The usable bars of each chart payload: ``_value``, and whether the payload quotes the pair directly."""
    p = payloads.where(F.col("provider") == "yahoo")
    schema = ("struct<chart: struct<result: array<struct<timestamp: array<bigint>, "
              "indicators: struct<quote: array<struct<close: array<string>>>>>>>>")
    direct = F.col("request") == F.concat("from_ccy", "to_ccy", F.lit("=X"))
    # Parse each body once; later steps only read fields of the parsed result.
    docs = p.select("payload_id", "fetched_at", "from_ccy", "to_ccy", direct.alias("_direct"),
                    F.try_element_at(F.from_json("body", schema).getField("chart").getField("result"),
                                     F.lit(1)).alias("_res"))
    closes = F.try_element_at(F.col("_res.indicators.quote"), F.lit(1)).getField("close")
    bars = docs.select("payload_id", "fetched_at", "from_ccy", "to_ccy", "_direct",
                       F.explode(F.arrays_zip(F.col("_res.timestamp").alias("ts"),
                                              closes.alias("close"))).alias("_bar"))
    close = F.expr(f"try_cast(_bar.close AS {_NUM})")
    value = F.when(F.col("_direct"), F.col("_close")).otherwise(F.lit(1).cast("decimal(1,0)") / F.col("_close"))
    return (bars.select("*", _utc_day(F.col("_bar.ts") + 3600).alias("date"), close.alias("_close"))
            .where(F.col("_close") > 0)
            .where(F.col("date") <= _utc_day(F.unix_seconds("fetched_at")))
            .select("payload_id", "fetched_at", "from_ccy", "to_ccy", "_direct", "date",
                    value.alias("_value")))


def parse_chart_rates(payloads: DataFrame) -> DataFrame:
    """Chart-quote JSON: the i-th bar stamp pairs with the i-th close.

    A bar belongs to the UTC day of its stamp plus one hour. Bars with a null
    or non-positive close, or dated after the fetch day, are dropped. A
    payload whose symbol is not ``FROMTO=X`` is a reverse quote, inverted; a
    pair uses reverse payloads only when its direct ones give no row. Per
    pair, day and payload the highest value is kept.
    """
    vals = chart_values(payloads)
    # Provider payloads are a fixed, small set, so a window over each pair is cheap.
    has_direct = F.max(F.col("_direct").cast("int")).over(Window.partitionBy("from_ccy", "to_ccy"))
    usable = vals.withColumn("_has_direct", has_direct).where(F.col("_direct") | (F.col("_has_direct") == 0))
    cands = (usable.groupBy("payload_id", "fetched_at", "from_ccy", "to_ccy", "date")
             .agg(F.max("_value").alias("_value"))
             .select("payload_id", "fetched_at", "from_ccy", "to_ccy", "date",
                     F.round("_value", 12).try_cast(RATE).alias("rate"), F.lit("yahoo").alias("source")))
    return _latest_per_day(cands, ["fetched_at", "payload_id"])


def _csv_lines(payloads: DataFrame) -> DataFrame:
    p = payloads.where(F.col("provider") == "csv")
    pair = r"^(.*)-([^-]*)$"
    return p.select(
        "payload_id", "fetched_at",
        F.regexp_extract("request", pair, 1).alias("from_ccy"),
        F.regexp_replace(F.regexp_extract("request", pair, 2), r"\.csv$", "").alias("to_ccy"),
        F.posexplode(F.split("body", r"\r?\n")).alias("_pos", "_line"))


def _csv_fields(lines: DataFrame) -> DataFrame:
    parts = F.split("_line", ",")
    body = lines.where(F.col("_pos") > 0).where(F.col("_line") != "")
    src = F.try_element_at(parts, F.lit(3))
    return body.select(
        "payload_id", "fetched_at", "from_ccy", "to_ccy", "_pos", "_line",
        F.try_element_at(parts, F.lit(1)).alias("_date_text"),
        F.expr(f"try_cast(try_element_at(split(_line, ','), 2) AS {_NUM})").alias("_num"),
        F.when(src.isNull() | (F.trim(src) == ""), F.lit("csv")).otherwise(src).alias("source"))


def _csv_valid(f: DataFrame) -> Column:
    return (F.coalesce(F.col("_date_text").rlike(_ISO_DATE), F.lit(False))
            & F.expr("try_to_date(_date_text)").isNotNull() & F.coalesce(F.col("_num") > 0, F.lit(False))
            & F.round("_num", 12).try_cast(RATE).isNotNull())


def csv_values(payloads: DataFrame) -> DataFrame:
    """The usable lines of each CSV payload, with their place ``_pos``."""
    f = _csv_fields(_csv_lines(payloads))
    return f.where(_csv_valid(f)).select(
        "payload_id", "fetched_at", "from_ccy", "to_ccy", "_pos",
        F.expr("try_to_date(_date_text)").alias("date"),
        F.round("_num", 12).try_cast(RATE).alias("rate"), "source")


def read_rate_csv(payloads: DataFrame) -> DataFrame:
    """CSV payloads named ``FROM-TO.csv`` with lines ``date,rate[,source]``.

    The header line is skipped. A line is kept when its date is shaped
    ``YYYY-MM-DD`` and its rate reads as a number above 0 that fits the rate
    column; a blank source
    becomes ``csv``. Within a payload the last line for a date wins.
    """
    return _latest_per_day(csv_values(payloads), ["fetched_at", "payload_id", "_pos"])


def csv_rejects(payloads: DataFrame) -> DataFrame:
    """CSV lines dropped per payload, malformed or with a rate that does not fit (header and blank lines excluded)."""
    f = _csv_fields(_csv_lines(payloads))
    return (f.groupBy("payload_id", "from_ccy", "to_ccy")
            .agg(F.count(F.when(~_csv_valid(f), 1)).alias("dropped_lines"),
                 F.count(F.lit(1)).alias("lines")))


def provider_series(payloads: DataFrame) -> DataFrame:
    """All parsed series with a ``provider`` column: frankfurter, yahoo or csv."""
    return (parse_daily_rates(payloads).withColumn("provider", F.lit("frankfurter"))
            .unionByName(parse_chart_rates(payloads).withColumn("provider", F.lit("yahoo")))
            .unionByName(read_rate_csv(payloads).withColumn("provider", F.lit("csv"))))


# Reference SQL (DuckDB, over rate_payloads under its own name) for the CSV
# reader, written from its definition.
READ_RATE_CSV_SQL = r"""
WITH p AS (
  SELECT DISTINCT payload_id, fetched_at, regexp_extract(request, '^(.*)-([^-]*)$', 1) AS from_ccy,
         regexp_replace(regexp_extract(request, '^(.*)-([^-]*)$', 2), '\.csv$', '') AS to_ccy,
         string_split_regex(body, '\r?\n') AS ls
  FROM rate_payloads WHERE provider = 'csv'
),
n AS (SELECT payload_id, fetched_at, from_ccy, to_ccy, ls, unnest(generate_series(1, len(ls))) AS pos FROM p),
f AS (
  SELECT payload_id, fetched_at, from_ccy, to_ccy, pos, string_split(ls[pos], ',') AS parts
  FROM n WHERE pos > 1 AND ls[pos] <> ''
),
v AS (
  SELECT payload_id, fetched_at, from_ccy, to_ccy, pos, parts[1] AS date_text,
         TRY_CAST(parts[2] AS DECIMAL(38, 18)) AS num,
         CASE WHEN parts[3] IS NULL OR trim(parts[3]) = '' THEN 'csv' ELSE parts[3] END AS source
  FROM f
),
k AS (
  SELECT from_ccy, to_ccy, TRY_CAST(date_text AS DATE) AS date, round(num, 12) AS rate, source,
         row_number() OVER (PARTITION BY from_ccy, to_ccy, TRY_CAST(date_text AS DATE)
                            ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
  FROM v
  WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date_text AS DATE) IS NOT NULL
    AND num > 0
)
SELECT from_ccy, to_ccy, date, rate, source FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB) for the daily-rate JSON parser, written from its definition.
PARSE_DAILY_RATES_SQL = r"""
WITH p AS (
  SELECT DISTINCT payload_id, fetched_at, from_ccy, CAST(body AS JSON) AS doc
  FROM rate_payloads WHERE provider = 'frankfurter' AND json_valid(body)
),
d AS (
  SELECT p.payload_id, p.fetched_at, p.from_ccy, e.key AS day, e.value AS codes, e.id AS did
  FROM p, json_each(p.doc, '$.rates') e
),
c AS (
  SELECT d.payload_id, d.fetched_at, d.from_ccy, d.day, d.did, e.key AS to_ccy, e.id AS cid,
         TRY_CAST(CAST(e.value AS VARCHAR) AS DECIMAL(38, 18)) AS num
  FROM d, json_each(d.codes) e
),
k AS (
  SELECT from_ccy, to_ccy, TRY_CAST(day AS DATE) AS date, round(num, 12) AS rate,
         row_number() OVER (PARTITION BY from_ccy, to_ccy, TRY_CAST(day AS DATE)
                            ORDER BY fetched_at DESC, payload_id DESC, did DESC, cid DESC) AS rn
  FROM c
  WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL AND num > 0
)
SELECT from_ccy, to_ccy, date, rate, 'frankfurter' AS source FROM k WHERE rn = 1
"""

# Reference SQL (DuckDB) for the chart-quote JSON parser, written from its
# definition. The reverse value 1 / close is computed exactly in integers.
PARSE_CHART_RATES_SQL = r"""
WITH p AS (
  SELECT DISTINCT payload_id, fetched_at, from_ccy, to_ccy, request = from_ccy || to_ccy || '=X' AS direct,
         CAST(json_extract(CAST(body AS JSON), '$.chart.result[0].timestamp') AS BIGINT[]) AS ts,
         CAST(json_extract(CAST(body AS JSON), '$.chart.result[0].indicators.quote[0].close') AS VARCHAR[]) AS cl
  FROM rate_payloads WHERE provider = 'yahoo' AND json_valid(body)
),
n AS (
  SELECT *, unnest(generate_series(1, greatest(coalesce(len(ts), 0), coalesce(len(cl), 0)))) AS i FROM p
),
b AS (
  SELECT payload_id, fetched_at, from_ccy, to_ccy, direct,
         DATE '1970-01-01' + CAST(floor((ts[i] + 3600) / 86400) AS INTEGER) AS date,
         TRY_CAST(cl[i] AS DECIMAL(38, 18)) AS close
  FROM n
),
v AS (
  SELECT payload_id, fetched_at, from_ccy, to_ccy, direct, date,
         CASE WHEN direct THEN round(close, 12)
              ELSE CAST(CAST((2 * CAST('1000000000000000000000000000000' AS HUGEINT)
                              + CAST(close * 1000000000000000000 AS HUGEINT))
                             // (2 * CAST(close * 1000000000000000000 AS HUGEINT)) AS DECIMAL(38, 0))
                        * CAST('0.000000000001' AS DECIMAL(13, 12)) AS DECIMAL(38, 12)) END AS value
  FROM b
  WHERE close > 0 AND date <= DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER)
),
u AS (
  SELECT * FROM v
  WHERE direct OR NOT EXISTS (SELECT 1 FROM v x WHERE x.direct AND x.from_ccy = v.from_ccy AND x.to_ccy = v.to_ccy)
),
m AS (SELECT payload_id, fetched_at, from_ccy, to_ccy, date, max(value) AS rate FROM u GROUP BY 1, 2, 3, 4, 5),
k AS (
  SELECT *, row_number() OVER (PARTITION BY from_ccy, to_ccy, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM m
)
SELECT from_ccy, to_ccy, date, rate, 'yahoo' AS source FROM k WHERE rn = 1
"""
