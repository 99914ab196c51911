"""Values at the edges of what the tables may hold. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sparkledger.operators import entities as E
from sparkledger.operators import explore as Q
from sparkledger.operators import networth as W
from sparkledger.operators import rates as X
from sparkledger.plans.ledger import Ledger
from sparkledger.sources import rate_payloads as S
from sparkledger.sources.tables import RAW_SCHEMAS

DAY = dt.date(2026, 3, 10)
RATES = "book_id long, from_ccy string, to_ccy string, date date, rate decimal(19,12), source string"


def _entities(spark, numbers):
    return spark.createDataFrame([(1, "entity", name, ent, None) for name, ent in numbers.items()], RAW_SCHEMAS["book_meta"])


ALL = {"CategoryTag": 40, "UserTag": 41, "CashFlowTransaction": 20, "InvestmentTransaction": 21}


def test_rates_that_do_not_fit_are_left_out(spark):
    body = "date,rate,source\n2026-03-09,15000000,x\n2026-03-10,1.25,x"
    payload = [(1, "csv", "EUR-USD.csv", "EUR", "USD", dt.datetime(2026, 3, 11), body)]
    payloads = spark.createDataFrame(payload, RAW_SCHEMAS["rate_payloads"])
    assert [(r.date, r.rate) for r in S.read_rate_csv(payloads).collect()] == [(DAY, Decimal("1.25"))]
    assert [r.dropped_lines for r in S.csv_rejects(payloads).collect()] == [1]

    primary = spark.createDataFrame([(1, "VND", "EUR", DAY, Decimal("0.00000004"), "x"), (1, "BTC", "EUR", DAY, Decimal("90000"), "x")], RATES)
    assert [(r.from_ccy, r.to_ccy) for r in X.inverse_rates(primary).collect()] == [("EUR", "BTC")]
    base = spark.createDataFrame([(1, "EUR")], "book_id long, base_currency string")
    assert [(r.from_ccy, r.to_ccy) for r in X.cross_rates(primary, base).collect()] == [("VND", "BTC")]


def test_holding_value_is_rounded_once(spark):
    row = lambda schema, *values: spark.createDataFrame([values], schema)
    held = W.holding_positions(
        row("book_id long, z_pk long, z_deletioncount int, zaccount long, zsecurity long", 1, 1, 0, 1, 1),
        row("book_id long, zposition long, z_deletioncount int, zlatestunits decimal(18,6), zlatestcostbasis decimal(18,2)",
            1, 1, 0, Decimal("0.999999"), Decimal(0)),
        row("book_id long, id long, name string, currency string", 1, 1, "A", "EUR"),
        row("book_id long, id long, name string, ticker string, currency string, asset_class string", 1, 1, "S", "S", "EUR", "Stock"),
        row("book_id long, security_id long, close decimal(18,6), date date", 1, 1, Decimal("0.005"), DAY))
    assert [r.value for r in held.collect()] == [Decimal("0.00")]


@pytest.mark.parametrize("numbers, status", [({**ALL, "UserTag": None}, "ok"), ({k: v for k, v in ALL.items() if k != "UserTag"}, "rejected")])
def test_book_lacks_an_entity_only_without_its_row(spark, numbers, status):
    account = spark.createDataFrame([(1, 0, "EUR")], "book_id long, z_deletioncount int, zcurrency string")
    txns = spark.createDataFrame([], "book_id long, z_deletioncount int, z_ent int")
    meta = _entities(spark, numbers)
    assert [r.status for r in E.connect_books(meta, account, txns, E.base_currency(meta, account)).collect()] == [status]


def test_free_sql_binds_the_base_and_leaves_no_views(spark, small_dir):
    spark.range(3).createOrReplaceTempView("accounts")
    ledger = Ledger.load(spark, small_dir, base="CHF")
    found = Q.free_sql(ledger, "SELECT :base AS base, count(*) AS n FROM q_account", DAY, DAY).collect()
    assert found[0].base == "CHF" and found[0].n > 0
    assert spark.table("accounts").count() == 3 and not spark.catalog.tableExists("q_account")
    spark.catalog.dropTempView("accounts")


def test_lines_without_a_base_amount_are_counted_per_book(spark):
    lines = spark.createDataFrame(
        [(1, "EUR", Decimal("1.00"), None), (1, "EUR", None, DAY), (1, "USD", Decimal("1.00"), DAY), (1, "USD", Decimal("1.00"), None),
         (1, "CHF", Decimal("1.00"), DAY), (1, None, Decimal("1.00"), DAY), (2, "USD", Decimal("1.00"), DAY)],
        "book_id long, currency string, amount decimal(18,2), date date")
    rates = spark.createDataFrame([(1, "USD", "EUR", DAY, Decimal("0.9"), "x")], RATES)
    base = spark.createDataFrame([(1, "EUR"), (2, "USD")], "book_id long, base_currency string")
    found = {r.book_id: r.n for r in X.unconverted_lines(lines, rates, base).collect()}
    looked_up = X.convert(lines, rates, base, "date", "amount").where("amount_base is null").groupBy("book_id").count()
    assert found == {1: 4, 2: 0} and {r.book_id: r["count"] for r in looked_up.collect()} == {1: 4}
