"""Operators on small hand-built rows: trees, payload parsing, rate derivation, duplicates.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F
from sparkledger.operators import rates as X
from sparkledger.sources import rate_payloads as S
from sparkledger.sources.tables import RAW_SCHEMAS

TS = dt.datetime(2026, 3, 10, 12, 0, 0)


def _meta(spark, books=(1,)):
    rows = []
    for b in books:
        rows += [(b, "entity", "CategoryTag", 40, None), (b, "entity", "UserTag", 41, None),
                 (b, "entity", "CashFlowTransaction", 20, None), (b, "entity", "InvestmentTransaction", 21, None)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["book_meta"])


def _tag(book, pk, name, parent, ztype=1, ent=40, deleted=0):
    return (book, pk, ent, deleted, name, None, parent, ztype, 0, None, None)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["rate_payloads"])


def test_daily_rates_latest_fetch_wins(spark):
    old = '{"base":"EUR","rates":{"2026-03-02":{"USD":1.1,"GBP":null},"2026-03-03":{"USD":1.2}}}'
    new = '{"base":"EUR","rates":{"2026-03-03":{"USD":1.25},"bad-day":{"USD":2}}}'
    p = _payloads(spark, [(1, "frankfurter", "q", "EUR", "USD", TS, old),
                          (2, "frankfurter", "q", "EUR", "USD", TS + dt.timedelta(days=1), new),
                          (3, "frankfurter", "q", "EUR", "USD", TS, "not json")])
    got = {(r.from_ccy, r.to_ccy, r.date): r.rate for r in S.parse_daily_rates(p).collect()}
    assert got == {("EUR", "USD", dt.date(2026, 3, 2)): decimal.Decimal("1.1"),
                   ("EUR", "USD", dt.date(2026, 3, 3)): decimal.Decimal("1.25")}


def _chart(stamps, closes):
    ts = ",".join(str(s) for s in stamps)
    cl = ",".join("null" if c is None else str(c) for c in closes)
    return ('{"chart":{"result":[{"timestamp":[%s],"indicators":{"quote":[{"close":[%s]}]}}]}}' % (ts, cl))


def test_chart_rates_shift_drop_and_reverse(spark):
    day = 1772755200  # 2026-03-06 00:00 UTC
    bar = day - 3600  # 23:00 UTC the day before belongs to 2026-03-06
    direct = _chart([bar, bar + 86400, bar + 2 * 86400, bar + 30 * 86400], [1.5, None, 0, 9.9])
    fetched = dt.datetime(2026, 3, 20, 12, 0, 0)
    reverse_only = _chart([bar], [4.0])
    p = _payloads(spark, [(1, "yahoo", "EURUSD=X", "EUR", "USD", fetched, direct),
                          (2, "yahoo", "USDEUR=X", "EUR", "USD", fetched, _chart([bar], [0.5])),
                          (3, "yahoo", "GBPJPY=X", "GBP", "JPY", fetched, _chart([], [])),
                          (4, "yahoo", "JPYGBP=X", "GBP", "JPY", fetched, reverse_only)])
    got = {(r.from_ccy, r.to_ccy, r.date): r.rate for r in S.parse_chart_rates(p).collect()}
    assert got == {("EUR", "USD", dt.date(2026, 3, 6)): decimal.Decimal("1.5"),
                   ("GBP", "JPY", dt.date(2026, 3, 6)): decimal.Decimal("0.25")}


def test_csv_rates_skip_malformed_lines(spark):
    body = "date,rate,source\n2026-01-02,1.5,bank\n2026-1-3,1.6,x\n2026-01-04,-1,x\n2026-01-05,abc\n\n2026-01-06,1.7,\n"
    p = _payloads(spark, [(1, "csv", "CHF-USD.csv", "CHF", "USD", TS, body)])
    got = sorted((r.from_ccy, r.to_ccy, r.date, r.rate, r.source) for r in S.read_rate_csv(p).collect())
    assert got == [("CHF", "USD", dt.date(2026, 1, 2), decimal.Decimal("1.5"), "bank"),
                   ("CHF", "USD", dt.date(2026, 1, 6), decimal.Decimal("1.7"), "csv")]
    rej = S.csv_rejects(p).first()
    assert (rej.dropped_lines, rej.lines) == (3, 5)


def test_copies_of_a_series_are_made_by_many_tasks(spark):
    days = [("EUR", "USD", dt.date(2026, 1, 1) + dt.timedelta(days=k), decimal.Decimal(k + 1), "frankfurter", "frankfurter") for k in range(30)]
    series = spark.createDataFrame(days, "from_ccy string, to_ccy string, date date, rate decimal(19,12), source string, provider string")
    books = spark.range(400).selectExpr("id as book_id", "'EUR' as from_ccy", "'USD' as to_ccy", "'frankfurter' as provider")
    quotes = spark.createDataFrame([], RAW_SCHEMAS["fx_quotes"])
    rates = X.primary_rates(X.provider_rows(books.coalesce(1), series), quotes)
    tasks = [r["count"] for r in rates.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400 * 30 and max(tasks) < 400 * 30 / 4


def test_inverse_and_cross_rates(spark):
    d = dt.date(2026, 1, 1)
    rows = [(1, "EUR", "USD", d, decimal.Decimal("2.0"), "book"),
            (1, "GBP", "USD", d, decimal.Decimal("4.0"), "book"),
            (1, "USD", "GBP", d, decimal.Decimal("0.3"), "book")]  # its own reverse wins over an inverse
    primary = spark.createDataFrame(rows, "book_id long, from_ccy string, to_ccy string, date date, "
                                          "rate decimal(19,12), source string")
    base = spark.createDataFrame([(1, "USD")], "book_id long, base_currency string")
    got = {(r.from_ccy, r.to_ccy): (float(r.rate), r.source) for r in X.derive_rates(primary, base).collect()}
    assert got == {("EUR", "USD"): (2.0, "book"), ("GBP", "USD"): (4.0, "book"), ("USD", "GBP"): (0.3, "book"),
                   ("USD", "EUR"): (0.5, "book-derived"),
                   ("EUR", "GBP"): (0.5, "cross-derived"), ("GBP", "EUR"): (2.0, "cross-derived")}
