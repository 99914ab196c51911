"""Every report on the small golden book gives the values that follow from its eight transactions by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from golden import SCHEDULED, _line, _txn, golden_rows, ledger

from sparkledger.plans import reports as R

YEAR = {"start": "2024-01-01", "end": "2024-12-31"}


@pytest.fixture(scope="module")
def book(spark):
    return ledger(spark)


def plain(value):
    """Numbers as floats and days as text, so that expected rows are easy to read."""
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return float(value) if value is not None and not isinstance(value, (str, bool, list)) else value


EXPECTED = [
    (R.payee_list, {}, "id name", [(30, "Grocer"), (31, "Employer"), (32, "Broker")]),
    (R.security_list, {}, "id ticker currency", [(40, "TST", "USD")]),
    (R.category_tree, {}, "id full_name depth kind", [
        (10, "Food", 0, "expense"), (11, "Food:Groceries", 1, "expense"), (12, "Salary", 0, "income"), (13, "Transfer", 0, "system"), (14, "Buy", 0, "system"),
        (15, "Dividend Income", 0, "income")]),
    (R.splits_view, {}, "id account category amount transfer_account tags", [
        (200, "Checking", "Salary", 3000, None, None), (201, "Checking", "Food:Groceries", -100, None, "vacation"), (202, "Euro Checking", "Food:Groceries", -50, None, None),
        (203, "Checking", "Transfer", -500, "Brokerage", None), (204, "Brokerage", "Transfer", 500, "Checking", None),
        (205, "Credit Card", "Food:Groceries", -80, None, None), (206, "Brokerage", "Buy", -400, None, None), (207, "Brokerage", "Dividend Income", 5, None, None)]),
    (R.investment_transactions, {}, "id action units amount", [(106, "Buy", 10, -400), (107, "Dividend Income", None, 5)]),
    (R.latest_rates, {}, "from_ccy to_ccy date rate", [("EUR", "USD", "2026-09-06", 1.1), ("USD", "EUR", "2026-09-06", 0.909090909091)]),
    (R.rate_coverage, {}, "pair source first last days", [
        ("EUR/USD", "bank", "2024-01-01", "2024-02-01", 2), ("EUR/USD", "book", "2026-09-06", "2026-09-06", 1),
        ("USD/EUR", "bank-derived", "2024-01-01", "2024-02-01", 2), ("USD/EUR", "book", "2026-09-06", "2026-09-06", 1)]),
    (R.splits_in_base, {}, "id fx_rate amount_base", [
        (200, 1, 3000), (201, 1, -100), (202, 1.08, -54), (203, 1, -500), (204, 1, 500), (205, 1, -80), (206, 1, -400), (207, 1, 5)]),
    (R.holdings, {}, "units price value cost_basis unrealized_gain value_base", [(10, 50, 500, 400, 100, 500)]),
    (R.net_worth_by_account, {}, "account cash securities total total_base", [
        ("Checking", 2400, 0, 2400, 2400), ("Brokerage", 105, 500, 605, 605), ("Euro Checking", -50, 0, -50, -55), ("Credit Card", -80, 0, -80, -80)]),
    (R.net_worth_by_type, {}, "type accounts total_base", [
        ("CHECKING", 2, 2345), ("BROKERAGENORMAL", 1, 605), ("CREDITCARD", 1, -80), ("ASSETS", 2, 3005), ("LIABILITIES", 2, -135), ("NET WORTH", 4, 2870)]),
    (R.currency_exposure, {}, "currency cash securities total_base share_pct", [("USD", 2425, 500, 2925, 101.9), ("EUR", -50, 0, -55, -1.9)]),
    (R.net_worth_change, {"start": "2024-12-01"}, "first_month last_month start_base end_base change_base", [("2024-12", "2026-09", 2871, 2870, -1)]),
    (R.spending_by_category, YEAR, "category lines spent_base share_pct", [("Food:Groceries", 3, 234, 100)]),
    (R.spending_by_category_month, YEAR, "month top_category spent_base", [("2024-01", "Food", 100), ("2024-02", "Food", 54), ("2024-03", "Food", 80)]),
    (R.spending_by_payee, YEAR, "payee charges avg_base total_base currencies", [("Grocer", 3, 78, 234, "EUR,USD")]),
    (R.top_payees, YEAR, "payee n total_base", [("Grocer", 3, 234)]),
    (R.largest_expenses, YEAR, "line_id amount amount_base", [(201, -100, -100), (205, -80, -80), (202, -50, -54)]),
    (R.largest_expense_lines, YEAR, "line_id amount_base", [(201, -100), (205, -80), (202, -54)]),
    (R.income_vs_expense, YEAR, "month income_base expenses_base net_base savings_rate_pct", [
        ("2024-01", 3000, 100, 2900, 97), ("2024-02", 0, 54, -54, None), ("2024-03", 0, 80, -80, None), ("2024-06", 5, 0, 5, 100)]),
    (R.spending_by_currency, YEAR, "category currency", [("Food:Groceries", "EUR"), ("Food:Groceries", "USD")]),
    (R.top_with_remainder, YEAR, "category lines spent_base", [("Food:Groceries", 3, 234)]),
    (R.category_spend_by_month, {**YEAR, "pattern": "groc"}, "month spent_base", [("2024-01", 100), ("2024-02", 54), ("2024-03", 80)]),
    (R.income_by_category_year, {}, "year category income_base", [("2024", "Salary", 3000), ("2024", "Dividend Income", 5)]),
    (R.portfolio, {}, "security units value gain_pct weight_pct", [("Test Fund", 10, 500, 25, 100)]),
    (R.allocation, {}, "dimension bucket positions value_base share_pct", [("asset class", "Large Cap", 1, 500, 100), ("currency", "USD", 1, 500, 100)]),
    (R.unrealized_by_lot, {}, "acquired days_held units cost_basis cost_per_unit price value unrealized_gain gain_pct", [
        ("2024-02-20", 929, 10, 400, 40, 50, 500, 100, 25)]),
    (R.security_return, {}, "security status invested_base proceeds_base income_base value_now_base total_gain_base gain_pct", [("Test Fund", "open", 400, 0, 5, 500, 105, 26.3)]),
    (R.realized_gains, {}, "security", []),
    (R.dividends_by_year, YEAR, "year ticker action payments amount amount_base", [("2024", "TST", "Dividend Income", 1, 5, 5)]),
    (R.investment_activity, YEAR, "id action amount amount_base", [(107, "Dividend Income", 5, 5), (106, "Buy", -400, -400)]),
    (R.dividend_history, {"ticker": "TST"}, "date amount amount_base", [("2024-06-01", 5, 5)]),
    (R.ticker_holdings, {"ticker": "TST"}, "account units price value value_base", [("Brokerage", 10, 50, 500, 500)]),
    (R.one_legged_transfers, {}, "line_id", []),
    (R.possible_duplicates, YEAR, "date", []),
    (R.uncategorized, YEAR, "line_id", []),
    (R.stale_accounts, {}, "account last_transaction days_silent", [
        ("Checking", "2024-02-15", 934), ("Euro Checking", "2024-02-10", 939), ("Brokerage", "2024-06-01", 827), ("Credit Card", "2024-03-01", 919)]),
    (R.old_uncleared, {}, "account uncleared oldest net_amount", [
        ("Checking", 1, "2024-02-15", -500), ("Euro Checking", 1, "2024-02-10", -50), ("Brokerage", 1, "2024-02-15", 500), ("Credit Card", 1, "2024-03-01", -80)]),
    (R.stale_prices, {}, "security price price_date", [("Test Fund", 50, "2024-12-31")]),
    (R.lot_reconciliation, {}, "security", []),
    (R.missing_rates, {}, "currency first_rate last_rate days state", [("EUR", "2024-01-01", "2026-09-06", 3, "ok")]),
    (R.tagged_lines, {"pattern": "VACA"}, "line_id amount tags", [(201, -100, "vacation")]),
    (R.transfers_between, {"account": "check", "other": "broker"}, "line_id amount", [(203, -500)]),
    (R.match_names, {"pattern": "gro"}, "kind name", [("category", "Food:Groceries"), ("payee", "Grocer")]),
    (R.suggest_categories, {}, "line_id", []),
]


@pytest.mark.parametrize("report,options,columns,expected", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_report_of_the_golden_book(spark, book, report, options, columns, expected):
    rows = report(spark, book, **options)
    got = [tuple(plain(v) for v in r) for r in rows.select(*columns.split()).collect()]
    assert sorted(got, key=str) == sorted([tuple(plain(v) for v in r) for r in expected], key=str)


def test_history_of_the_golden_book(spark, book):
    months = {r.month: tuple(map(plain, r[2:])) for r in R.net_worth_history(spark, book, start="2024-01-01").select("book_id", "month", "cash_base", "securities_base", "net_worth_base").collect()}
    assert months["2024-12"] == (2371, 500, 2871) and months["2024-01"] == (2900, 0, 2900)
    balances = {(r.account, r.month): float(r.balance) for r in R.monthly_balances(spark, book).collect()}
    assert balances["Checking", "2024-02"] == 2400 and balances["Euro Checking", "2024-01"] == 0 and balances["Credit Card", "2026-09"] == -80
    shown = {r.month: float(r.balance) for r in R.account_balance_history(spark, book, pattern="CREDIT", start="2024-03-05").collect()}
    assert min(shown) == "2024-03" and set(shown.values()) == {-80.0}


def test_checks_of_the_golden_book(spark, book):
    found = [int(r.n) for r in R.hygiene_summary(spark, book).collect()]
    assert sorted(found) == [0, 0, 0, 0, 0, 0, 1, 4, 4]
    assert {r.currency: r.accounts for r in R.book_status(spark, book).collect()} == {"USD": 3, "EUR": 1}


def test_another_base_currency(spark):
    lines = {r.id: float(r.amount_base) for r in R.splits_in_base(spark, ledger(spark, base="EUR")).collect()}
    assert lines[201] == -90.91 and lines[202] == -50


def test_a_period_reaches_the_scan(spark, small_dir, capsys):
    rows = R.transactions_view(spark, small_dir, start="2025-01-01", end="2025-01-31")
    rows.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(zentereddate," in s and "LessThan(zentereddate," in s for s in scans)
    everything = R.transactions_view(spark, small_dir).where("date between '2025-01-01' and '2025-01-31'")
    assert sorted(map(str, rows.collect())) == sorted(map(str, everything.collect()))


def test_free_sql_builds_only_what_a_query_names(spark):
    book = ledger(spark)
    rows = R.free_sql(spark, book, "SELECT name FROM Q_ACCOUNT a WHERE id IN (SELECT zaccount FROM txns WHERE zamount > 1000)")
    assert [r.name for r in rows.collect()] == ["Checking"]
    assert "rates" not in book.__dict__ and "categories" not in book.__dict__


def test_scheduled_transactions_stay_out_of_the_lines(spark):
    rows = golden_rows()
    rows["txns"].append(_txn(108, SCHEDULED, 4, 30, "2026-10-01", -9, zrecurrencejson='{"every": "month"}'))
    rows["txn_lines"].append(_line(208, 108, 11, -9))
    book = ledger(spark, rows)
    found = R.scheduled_transactions(spark, book).select("id", "next_date", "account", "currency", "payee", "amount", "recurrence_json").collect()
    assert [tuple(map(plain, r)) for r in found] == [(108, "2026-10-01", "Credit Card", "USD", "Grocer", -9, '{"every": "month"}')]
    assert R.splits_view(spark, book).where("id = 208").count() == 0
