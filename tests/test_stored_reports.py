"""Jobs over stored rates and a stream of payloads, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal as D

from golden import CASH, _line, _txn, golden_rows, ledger, row

from sparkledger.operators.rates import compare_rates
from sparkledger.plans import jobs
from sparkledger.plans import reports as R


def payload(pk, provider, request, pair, hour, body):
    return pk, provider, request, *pair, dt.datetime(2026, 1, 10, hour), body


def daily(**rates):
    return json.dumps({"rates": {day.replace("_", "-")[1:]: {"EUR": rate} for day, rate in rates.items()}})


def chart(close, day="2026-01-05"):
    stamp = int(dt.datetime.fromisoformat(day + "T23:00:00+00:00").timestamp()) - 86400
    return json.dumps({"chart": {"result": [{"timestamp": [stamp, stamp], "indicators": {"quote": [{"close": [close, None]}]}}]}})


USD_EUR, GBP_USD, CHF_USD = ("USD", "EUR"), ("GBP", "USD"), ("CHF", "USD")
PAYLOADS = [
    payload(1, "frankfurter", "q", USD_EUR, 1, daily(_2026_01_05=0.9, _2026_01_06=0.8)),
    payload(2, "frankfurter", "q", USD_EUR, 2, daily(_2026_01_05=0.9, _2026_01_06=0.81, _2026_01_07=None)),
    payload(3, "frankfurter", "q", USD_EUR, 3, daily(_2026_01_05=0.9, _2026_01_06=0.8)),
    payload(4, "frankfurter", "q", USD_EUR, 4, "{broken"),
    payload(5, "yahoo", "USDGBP=X", GBP_USD, 1, chart(0.5)), payload(6, "yahoo", "GBPUSD=X", GBP_USD, 2, chart(1.9, "2026-01-06")),
    payload(7, "yahoo", "USDCHF=X", CHF_USD, 2, chart(0.8)),
    payload(8, "csv", "CHF-USD.csv", CHF_USD, 1, "date,rate\n2026-01-05,1.1\n2026-01-05,1.2,bank\nbad,1\n2026-01-06,-1\n"),
]
CURRENT = {
    ("frankfurter", "USD", "EUR", "2026-01-05", 0.9, 0.9, 0, 3), ("frankfurter", "USD", "EUR", "2026-01-06", 0.8, 0.8, 2, 3),
    ("yahoo", "GBP", "USD", "2026-01-06", 1.9, 1.9, 0, 2), ("yahoo", "CHF", "USD", "2026-01-05", 1.25, 1.25, 0, 2),
    ("csv", "CHF", "USD", "2026-01-05", 1.2, 1.2, 0, 1)}


def test_rate_tables_are_compared_with_equal_nulls(spark):
    schema = "book_id long, from_ccy string, to_ccy string, date string, rate decimal(19,12), source string"
    one = dt.date(2026, 1, 1).isoformat()
    old = spark.createDataFrame([(1, "EUR", None, one, D(1), "a"), (1, "EUR", "USD", one, D(1), "a"), (1, "EUR", "USD", "2026-01-02", D(1), "a"), (2, "A", "B", one, D(1), None)], schema)
    new = spark.createDataFrame([(1, "EUR", None, one, D(1), "a"), (1, "EUR", "USD", one, D(1), "b"), (1, "EUR", "USD", "2026-01-03", D(1), "a"), (2, "A", "B", one, D(1), None)], schema)
    assert {tuple(r) for r in compare_rates(old, new).collect()} == {(1, "EUR", None, 1, 0, 0, 0), (1, "EUR", "USD", 0, 1, 1, 1), (2, "A", "B", 1, 0, 0, 0)}


def test_files_of_a_fresh_sync_are_the_same(spark):
    book, files = ledger(spark), tempfile.mkdtemp(prefix="rate-files-")
    jobs.export_rate_series(spark, book, out=files)
    rows = jobs.check_rate_series(spark, book, files, out=tempfile.mkdtemp(prefix="rate-check-")).collect()
    assert {(r.from_ccy, r.to_ccy, r.same, r.changed, r.added, r.lost) for r in rows} == {("EUR", "USD", 3, 0, 0, 0), ("USD", "EUR", 3, 0, 0, 0)}


def test_suggestions_follow_the_same_merchant(spark):
    rows = golden_rows()
    names = {33: "GROCER #12 ", 34: " grocer", 35: "#7", 36: "New", 37: "Tie"}
    rows["payees"] += [row(k, zname=n) for k, n in names.items()]
    rows["tags"].append(row(16, 75, zname="Uncategorized", ztype=3))
    cases = [  # id, payee, category
        (300, 33, None), (301, 34, 16), (302, 35, None), (303, None, None), (304, 36, 16), (305, 34, 12), (306, 37, 11), (307, 37, 10), (308, 37, None), (309, 36, 13)]
    rows["txns"] += [_txn(k, CASH, 1, p, "2025-01-01" if k != 307 else "2025-01-02", -1) for k, p, _ in cases]
    rows["txn_lines"] += [_line(k, k, c, -1) for k, _, c in cases]
    got = {r.line_id: tuple(r)[2:] for r in R.suggest_categories(spark, ledger(spark, rows)).collect()}
    none = (None, None, 0, None)
    # three of the grocer's four categorized lines are groceries; of two equal categories the later one counts
    assert got == {300: (11, "Food:Groceries", 3, 75.0), 301: (11, "Food:Groceries", 3, 75.0), 302: none, 303: none, 304: none, 308: (10, "Food", 1, 50.0)}
