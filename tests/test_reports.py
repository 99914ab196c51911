"""Every report runs on the odd tables without repeating a key; every job stores and reruns alike."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import jobs as J
from sparkledger.plans import reports as R

# (report, key columns): a key names at most one row of the result.
REPORTS = [
    (R.resolve_entities, ["book_id", "role"]),
    (R.base_currency, ["book_id"]),
    (R.accounts_view, ["book_id", "id"]),
    (R.category_tree, ["book_id", "id"]),
    (R.user_tags, ["book_id", "id"]),
    (R.payee_list, ["book_id", "id"]),
    (R.security_list, ["book_id", "id"]),
    (R.transactions_view, ["book_id", "id"]),
    (R.splits_view, ["book_id", "id"]),
    (R.resolve_transfers, ["book_id", "line_id"]),
    (R.split_tags, ["book_id", "line_id"]),
    (R.daily_quotes, ["book_id", "security_id", "date"]),
    (R.latest_quotes, ["book_id", "security_id"]),
    (R.investment_transactions, ["book_id", "id"]),
    (R.scheduled_transactions, ["book_id", "id"]),
    (R.read_rate_csv, ["from_ccy", "to_ccy", "date"]),
    (R.parse_daily_rates, ["from_ccy", "to_ccy", "date"]),
    (R.parse_chart_rates, ["from_ccy", "to_ccy", "date"]),
    (R.book_rates, ["book_id", "from_ccy", "to_ccy", "date"]),
    (R.required_rates, ["book_id", "from_ccy", "to_ccy"]),
    (R.select_rate_series, ["book_id", "from_ccy", "to_ccy"]),
    (R.merge_rates, ["book_id", "from_ccy", "to_ccy", "date"]),
    (R.inverse_rates, ["book_id", "from_ccy", "to_ccy", "date"]),
    (R.cross_rates, ["book_id", "from_ccy", "to_ccy", "date"]),
    (R.latest_rates, ["book_id", "from_ccy", "to_ccy"]),
    (R.rate_coverage, ["book_id", "pair", "source"]),
    (R.splits_in_base, ["book_id", "id"]),
    (R.transaction_rates, ["book_id", "transaction_id"]),
    (R.holdings, ["book_id", "position_id"]),
    (R.monthly_balances, ["book_id", "account_id", "month"]),
    (R.net_worth_by_account, ["book_id", "account_id"]),
    (R.net_worth_by_type, ["book_id", "rank", "type"]),
    (R.currency_exposure, ["book_id", "currency"]),
    (R.net_worth_history, ["book_id", "month"]),
    (R.net_worth_change, ["book_id"]),
    (R.spending_by_category, ["book_id", "category"]),
    (R.spending_by_category_month, ["book_id", "month", "top_category"]),
    (R.spending_by_payee, ["book_id", "payee"]),
    (R.spending_trend, ["book_id", "top_category"]),
    (R.recurring_charges, ["book_id", "payee", "currency"]),
    (R.price_increases, ["book_id", "payee", "currency"]),
    (R.largest_expenses, ["book_id", "line_id"]),
    (R.income_vs_expense, ["book_id", "month"]),
    (R.top_with_remainder, ["book_id", "category"]),
    (R.spending_by_currency, ["book_id", "category", "currency"]),
    (R.portfolio, ["book_id", "position_id"]),
    (R.allocation, ["book_id", "dimension", "bucket"]),
    (R.unrealized_by_lot, ["book_id", "lot_id"]),
    (R.security_return, ["book_id", "security_id"]),
    (R.realized_gains, ["book_id", "security_id"]),
    (R.dividends_by_year, ["book_id", "year", "security", "ticker", "action", "currency"]),
    (R.investment_activity, ["book_id", "id"]),
    (R.uncategorized, ["book_id", "line_id"]),
    (R.suggest_categories, ["book_id", "line_id"]),
    (R.possible_duplicates, ["book_id", "account_id", "date", "payee", "amount"]),
    (R.one_legged_transfers, ["book_id", "line_id"]),
    (R.stale_accounts, ["book_id", "account_id"]),
    (R.old_uncleared, ["book_id", "account_id"]),
    (R.stale_prices, ["book_id", "position_id"]),
    (R.lot_reconciliation, ["book_id", "position_id"]),
    (R.missing_rates, ["book_id", "currency"]),
    (R.hygiene_summary, ["book_id", "check_name"]),
    (R.book_status, ["book_id", "currency"]),
    (R.book_health, ["book_id", "check_name"]),
    (R.category_spend_by_month, ["book_id", "month"]),
    (R.top_payees, ["book_id", "payee"]),
    (R.tagged_lines, ["book_id", "line_id"]),
    (R.transfers_between, ["book_id", "line_id"]),
    (R.account_balance_history, ["book_id", "account_id", "month"]),
    (R.income_by_category_year, ["book_id", "year", "category"]),
    (R.ticker_holdings, ["book_id", "position_id"]),
    (R.dividend_history, ["book_id", "transaction_id", "line_id"]),
    (R.largest_expense_lines, ["book_id", "line_id"]),
    (R.match_names, ["book_id", "kind", "name"]),
    (R.free_sql, ["book_id", "type", "currency"]),
    (R.budget_targets, ["book_id", "target_id"]),
    (R.budget_vs_actual, ["book_id", "item_id", "month"]),
    (R.bank_balance_check, ["book_id", "account_id"]),
    (R.cash_forecast, ["book_id", "account_id", "date"]),
]

JOBS = [
    (J.connect_books, ["book_id"]),
    (J.sync_rates, ["book_id", "from_ccy", "to_ccy", "date"]),
    (J.build_ledger_views, ["book_id", "relation"]),
    (J.rebase_ledger, ["book_id", "id"]),
    (J.export_report, ["book_id", "category"]),
    (J.export_rate_series, ["book_id", "from_ccy", "to_ccy", "date"]),
]


def _assert_keyed(df, keys):
    assert set(keys) <= set(df.columns), f"missing key columns in {df.columns}"
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    assert dup.limit(1).count() == 0, f"repeated key: {dup.first()}"


@pytest.mark.parametrize("fn,keys", REPORTS, ids=[f.__name__ for f, _ in REPORTS])
def test_report_on_odd_tables(spark, odd_dir, fn, keys):
    df = fn(spark, odd_dir)
    _assert_keyed(df, keys)
    spark.catalog.clearCache()


@pytest.mark.parametrize("fn,keys", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_job_stores_and_reruns(spark, small_dir, fn, keys):
    out = tempfile.mkdtemp(prefix=f"sparkledger-{fn.__name__}-")
    first = fn(spark, small_dir, out=out)
    rows = sorted(map(tuple, first.collect()), key=repr)
    _assert_keyed(first, keys)
    second = fn(spark, small_dir, out=out)
    assert sorted(map(tuple, second.collect()), key=repr) == rows
