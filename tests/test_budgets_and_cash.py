"""Budget and cash reports on small hand-built rows. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from sparkledger.operators import budgets as B
from sparkledger.operators import cash as C
from sparkledger.sources.tables import RAW_SCHEMAS

AS_OF = dt.date(2026, 3, 10)


def test_budget_counts_subcategories_and_takes_the_latest_target(spark):
    table = lambda name, rows: spark.createDataFrame(rows, RAW_SCHEMAS[name])
    items = B.budget_items(table("budgets", [(1, 1, 9, 0, "Home"), (1, 2, 9, 1, "Deleted")]),
                           table("budget_items", [(1, 10, 9, 0, 1, 100), (1, 11, 9, 0, 2, 100), (1, 12, 9, 0, 1, 999)]))
    targets = table("budget_item_targets", [
        (1, 1, 9, 0, 10, 20260101, D("50.00")), (1, 2, 9, 0, 10, 20260201, D("60.00")), (1, 3, 9, 0, 10, 20260201, None),
        (1, 4, 9, 1, 10, 20260201, D("99.00")), (1, 5, 9, 0, 11, 20260101, D("1.00"))])
    categories = spark.createDataFrame(
        [(1, 100, None, "Food", "expense"), (1, 101, 100, "Food:Out", "expense"), (1, 102, 101, "Food:Out:Bar", "expense")],
        "book_id long, id long, parent_id long, full_name string, kind string")
    line = lambda category, day, amount, transfer=False, excluded=0: (1, category, day, amount, transfer, excluded)
    lines = spark.createDataFrame([
        line(100, dt.date(2026, 1, 31), D("-10.00")), line(102, dt.date(2026, 1, 1), D("-5.50")), line(101, dt.date(2026, 1, 5), None),
        line(100, dt.date(2026, 1, 5), D("-7.00"), transfer=True), line(100, dt.date(2026, 1, 5), D("-7.00"), excluded=1),
        line(100, dt.date(2026, 3, 1), D("-7.00"))],
        "book_id long, category_id long, date date, amount_base decimal(18,2), is_transfer boolean, excluded int")
    rows = B.budget_vs_actual(items, targets, categories, lines, AS_OF).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        (10, "2026-01", "Home", "Food", D("50.00"), D("15.50"), D("34.50")), (10, "2026-02", "Home", "Food", None, D("0.00"), None)]
    listed = B.budget_targets(items, targets, categories).collect()
    assert sorted((r.target_id, r.category) for r in listed) == [(1, "Food"), (2, "Food"), (3, "Food")]


def test_forecast_repeats_by_rule(spark):
    rule = '{"frequency":"%s","interval":%s,"occurrences":%s}'
    rules = [(1, dt.date(2026, 1, 31), "-1.00", rule % ("monthly", 1, 4)),      # due 31 March and 30 April, then over
             (2, dt.date(2026, 3, 9), "-2.00", rule % ("yearly", 1, "null")),   # due 9 March of the next year
             (3, dt.date(2026, 3, 31), "-4.00", '{"frequency":"monthly","inte'),  # broken: once
             (4, dt.date(2025, 3, 31), "-8.00", None)]                          # long past
    tx = spark.createDataFrame(
        [(1, k, 7, "scheduled", day, D(amount)) for k, day, amount, _ in rules]
        + [(1, 9, 7, "cash", AS_OF, D("100.00")), (1, 8, 7, "cash", dt.date(2026, 3, 11), D("5.00"))],
        "book_id long, id long, account_id long, kind string, date date, amount decimal(18,2)")
    txns = spark.createDataFrame([(1, k, text) for k, _, _, text in rules], "book_id long, z_pk long, zrecurrencejson string")
    assert sorted(tuple(r)[2:] for r in C.cash_forecast(tx, txns, AS_OF).collect()) == [
        (dt.date(2026, 3, 31), D("-5.00"), D("95.00")), (dt.date(2026, 4, 30), D("-1.00"), D("94.00")),
        (dt.date(2027, 3, 9), D("-2.00"), D("92.00"))]


def test_bank_balance_uses_the_day_of_the_download(spark):
    day = dt.date(2026, 3, 1)
    accounts = spark.createDataFrame([(1, 7, day, D("90.00")), (1, 8, day, D("3.00")), (1, 9, None, D("3.00"))],
                                     "book_id long, id long, last_download_date date, bank_reported_balance decimal(18,2)")
    tx = spark.createDataFrame([
        (1, 7, "cash", day, "cleared", D("100.00")), (1, 7, "cash", day, "uncleared", D("-15.00")), (1, 7, "cash", day, "uncleared", None),
        (1, 7, "cash", AS_OF, "cleared", D("1.00")), (1, 7, "scheduled", day, "cleared", D("1.00"))],
        "book_id long, account_id long, kind string, date date, status string, amount decimal(18,2)")
    assert sorted(tuple(r)[1:] for r in C.bank_balance_check(accounts, tx).collect()) == [
        (7, day, D("90.00"), D("85.00"), D("-15.00"), D("5.00")), (8, day, D("3.00"), D("0.00"), D("0.00"), D("3.00"))]
