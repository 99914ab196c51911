"""One function per report, from a landing folder to a result DataFrame.

Each function takes ``(spark, path)`` plus keyword parameters whose defaults
are the usual run: reporting day ``as_of`` (see ``DEFAULT_AS_OF``), the
period of the twelve months to it, each book's own base currency. The raw
tables are read from ``path`` (one ``<table>.parquet`` per table) and
nothing is computed until the returned DataFrame is acted on. Most reports
also take a ``Ledger`` in place of the path, whose relations and reporting
day they then share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkledger.functions.core import add_months
from sparkledger.operators import budgets as B
from sparkledger.operators import cash as C
from sparkledger.operators import entities as E
from sparkledger.operators import explore as Q
from sparkledger.operators import investments as I
from sparkledger.operators import networth as W
from sparkledger.operators import normalize as N
from sparkledger.operators import quality as H
from sparkledger.operators import rates as X
from sparkledger.operators import spending as P
from sparkledger.plans.ledger import DEFAULT_AS_OF, Ledger
from sparkledger.sources import rate_payloads as S
from sparkledger.sources.tables import BUDGET_TABLES, read_table, read_tables

AS_OF = DEFAULT_AS_OF


def _lg(spark, path, as_of=AS_OF, base=None, rate_preferences=None) -> Ledger:
    return Ledger.of(spark, path, as_of=as_of, base=base, rate_preferences=rate_preferences)


# -- registry -----------------------------------------------------------------
def resolve_entities(spark: SparkSession, path: str) -> DataFrame:
    return E.resolve_entities(read_table(spark, path, "book_meta"))


def base_currency(spark: SparkSession, path: str, override: str | None = None) -> DataFrame:
    return E.base_currency(read_table(spark, path, "book_meta"), read_table(spark, path, "accounts"), override)


# -- normalized relations -------------------------------------------------------
def accounts_view(spark, path) -> DataFrame:
    return N.accounts_view(read_table(spark, path, "accounts"))


def category_tree(spark, path) -> DataFrame:
    return _lg(spark, path).categories


def user_tags(spark, path) -> DataFrame:
    return _lg(spark, path).user_tags


def payee_list(spark, path) -> DataFrame:
    return _lg(spark, path).payees


def security_list(spark, path) -> DataFrame:
    return _lg(spark, path).securities


def transactions_view(spark, path, start=None, end=None) -> DataFrame:
    """All transactions, or those of a period if a bound is given."""
    lg = _lg(spark, path)
    return lg.transactions if start is None and end is None else lg.transactions_between(*lg.period(start, end))


def splits_view(spark, path) -> DataFrame:
    return _lg(spark, path).splits


def resolve_transfers(spark, path) -> DataFrame:
    return _lg(spark, path).transfers


def split_tags(spark, path) -> DataFrame:
    return _lg(spark, path).split_tags


def daily_quotes(spark, path) -> DataFrame:
    return N.daily_quotes(read_table(spark, path, "price_quotes"))


def latest_quotes(spark, path) -> DataFrame:
    return N.latest_quotes(N.daily_quotes(read_table(spark, path, "price_quotes")))


def investment_transactions(spark, path) -> DataFrame:
    return _lg(spark, path).investment_transactions


def scheduled_transactions(spark, path) -> DataFrame:
    return _lg(spark, path).scheduled


# -- rates --------------------------------------------------------------------
def read_rate_csv(spark, path) -> DataFrame:
    return S.read_rate_csv(read_table(spark, path, "rate_payloads"))


def csv_rate_rejects(spark, path) -> DataFrame:
    return S.csv_rejects(read_table(spark, path, "rate_payloads"))


def parse_daily_rates(spark, path) -> DataFrame:
    return S.parse_daily_rates(read_table(spark, path, "rate_payloads"))


def parse_chart_rates(spark, path) -> DataFrame:
    return S.parse_chart_rates(read_table(spark, path, "rate_payloads"))


def book_rates(spark, path) -> DataFrame:
    return X.book_rates(read_table(spark, path, "fx_quotes"))


def required_rates(spark, path, as_of=AS_OF) -> DataFrame:
    return _lg(spark, path, as_of).required_rates


def select_rate_series(spark, path, as_of=AS_OF, preferences: dict | None = None) -> DataFrame:
    return _lg(spark, path, as_of, rate_preferences=preferences).selected_series


def merge_rates(spark, path, as_of=AS_OF, base=None) -> DataFrame:
    return _lg(spark, path, as_of, base).rates


def inverse_rates(spark, path, as_of=AS_OF) -> DataFrame:
    return X.inverse_rates(_lg(spark, path, as_of).primary_rates)


def cross_rates(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    primary = lg.primary_rates
    return X.cross_rates(primary.unionByName(X.inverse_rates(primary)), lg.base)


def latest_rates(spark, path, as_of=AS_OF) -> DataFrame:
    return _lg(spark, path, as_of).latest_rates


def rate_coverage(spark, path, as_of=AS_OF) -> DataFrame:
    return X.rate_coverage(_lg(spark, path, as_of).rates)


SPLIT_BASE_COLUMNS = ["book_id", "id", "transaction_id", "date", "account_id", "currency", "kind", "category_id",
                      "category", "category_kind", "amount", "is_transfer", "excluded", "base_currency", "fx_rate",
                      "amount_base"]


def splits_in_base(spark, path, as_of=AS_OF, base=None) -> DataFrame:
    return _lg(spark, path, as_of, base).splits_base.select(*SPLIT_BASE_COLUMNS)


def transaction_rates(spark, path, as_of=AS_OF) -> DataFrame:
    return _lg(spark, path, as_of).transaction_rates


# -- balances and net worth ----------------------------------------------------------
def holdings(spark, path, as_of=AS_OF) -> DataFrame:
    return _lg(spark, path, as_of).holdings


def monthly_balances(spark, path, as_of=AS_OF) -> DataFrame:
    return _lg(spark, path, as_of).monthly_balances


def _nw_inputs(lg: Ledger):
    return lg.open_accounts, lg.cash_to_date, lg.holdings, lg.latest_rates, lg.base


def net_worth_by_account(spark, path, as_of=AS_OF) -> DataFrame:
    return W.net_worth_by_account(*_nw_inputs(_lg(spark, path, as_of)))


def net_worth_by_type(spark, path, as_of=AS_OF) -> DataFrame:
    return W.net_worth_by_type(*_nw_inputs(_lg(spark, path, as_of)))


def currency_exposure(spark, path, as_of=AS_OF) -> DataFrame:
    return W.currency_exposure(*_nw_inputs(_lg(spark, path, as_of)))


def _history(lg: Ledger, start) -> DataFrame:
    start, _ = lg.period(start)
    return W.net_worth_history(lg.monthly_balances, lg.open_accounts, lg.investment_transactions, lg.securities,
                               lg.raw["price_quotes"], lg.rates, lg.base, start)


def net_worth_history(spark, path, as_of=AS_OF, start=None) -> DataFrame:
    return _history(_lg(spark, path, as_of), start)


def net_worth_change(spark, path, as_of=AS_OF, start=None) -> DataFrame:
    return W.net_worth_change(_history(_lg(spark, path, as_of), start))


# -- spending ----------------------------------------------------------------------
def _spend(fn, spark, path, as_of, start, end, **kw) -> DataFrame:
    lg = _lg(spark, path, as_of)
    period = lg.period(start, end)
    return fn(lg.splits_between(*period), *period, **kw)


def spending_by_category(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    return _spend(P.spending_by_category, spark, path, as_of, start, end)


def spending_by_category_month(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    return _spend(P.spending_by_category_month, spark, path, as_of, start, end)


def spending_by_payee(spark, path, as_of=AS_OF, start=None, end=None, k: int = 25) -> DataFrame:
    return _spend(P.spending_by_payee, spark, path, as_of, start, end, k=k)


def spending_trend(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    first = add_months(lg.as_of.replace(day=1), -13)
    return P.spending_trend(lg.splits_between(first, lg.as_of), lg.as_of)


def recurring_charges(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    period = lg.period(start, end)
    return P.recurring_charges(lg.splits_between(*period), *period, lg.as_of)


def price_increases(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    return _spend(P.price_increases, spark, path, as_of, start, end)


def largest_expenses(spark, path, as_of=AS_OF, start=None, end=None, k: int = 30) -> DataFrame:
    return _spend(P.largest_expenses, spark, path, as_of, start, end, k=k)


def largest_expense_lines(spark, path, as_of=AS_OF, start=None, end=None, k: int = 25) -> DataFrame:
    return _spend(P.largest_expenses, spark, path, as_of, start, end, k=k, cents=True)


def income_vs_expense(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    period = lg.period(start, end)
    return P.income_vs_expense(lg.splits_between(*period), *period, lg.as_of)


def top_with_remainder(spark, path, as_of=AS_OF, start=None, end=None, k: int = 10) -> DataFrame:
    return _spend(P.top_with_remainder, spark, path, as_of, start, end, k=k)


def spending_by_currency(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    return _spend(P.spending_by_currency, spark, path, as_of, start, end)


def top_payees(spark, path, as_of=AS_OF, start=None, end=None, k: int = 20) -> DataFrame:
    return _spend(P.top_payees, spark, path, as_of, start, end, k=k)


def category_spend_by_month(spark, path, pattern: str = "groc", as_of=AS_OF, start=None, end=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    period = lg.period(start, end)
    return P.category_spend_by_month(lg.splits_between(*period), pattern, *period)


def income_by_category_year(spark, path, as_of=AS_OF) -> DataFrame:
    return P.income_by_category_year(_lg(spark, path, as_of).splits_base)


# -- investments -------------------------------------------------------------------
def portfolio(spark, path, as_of=AS_OF) -> DataFrame:
    return I.portfolio(_lg(spark, path, as_of).holdings)


def allocation(spark, path, as_of=AS_OF) -> DataFrame:
    return I.allocation(_lg(spark, path, as_of).holdings)


def unrealized_by_lot(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return I.unrealized_by_lot(lg.raw["lots"], lg.raw["positions"], lg.accounts, lg.securities, lg.latest_quotes,
                               lg.as_of)


def _returns(lg: Ledger) -> DataFrame:
    return I.security_return(lg.investment_transactions, lg.trade_rates, lg.holdings)


def security_return(spark, path, as_of=AS_OF) -> DataFrame:
    return _returns(_lg(spark, path, as_of))


def realized_gains(spark, path, as_of=AS_OF) -> DataFrame:
    return I.realized_gains(_returns(_lg(spark, path, as_of)))


def dividends_by_year(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return I.dividends_by_year(lg.investment_transactions, lg.trade_rates, *lg.period(start, end))


def investment_activity(spark, path, as_of=AS_OF, start=None, end=None, k: int = 100) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return I.investment_activity(lg.investment_transactions, lg.trade_rates, *lg.period(start, end), k=k)


def dividend_history(spark, path, ticker: str = "BGFX", as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return I.dividend_history(lg.investment_transactions, lg.splits_base, ticker)


def ticker_holdings(spark, path, ticker: str = "BGFX", as_of=AS_OF) -> DataFrame:
    return I.ticker_holdings(_lg(spark, path, as_of).holdings, ticker)


# -- data quality ----------------------------------------------------------------------
def uncategorized(spark, path, as_of=AS_OF, start=None, end=None, k: int = 50) -> DataFrame:
    return _spend(H.uncategorized, spark, path, as_of, start, end, k=k)


def possible_duplicates(spark, path, as_of=AS_OF, start=None, end=None, k: int = 50) -> DataFrame:
    lg = _lg(spark, path, as_of)
    period = lg.period(start, end)
    return H.possible_duplicates(lg.transactions_between(*period), *period, k=k)


def one_legged_transfers(spark, path) -> DataFrame:
    lg = _lg(spark, path)
    return H.one_legged_transfers(lg.lines, lg.transfers)


def suggest_categories(spark, path) -> DataFrame:
    return H.suggest_categories(_lg(spark, path).lines)


def stale_accounts(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return H.stale_accounts(lg.open_accounts, lg.transactions, lg.as_of)


def old_uncleared(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return H.old_uncleared(lg.transactions, lg.as_of)


def stale_prices(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return H.stale_prices(lg.holdings, lg.as_of)


def lot_reconciliation(spark, path) -> DataFrame:
    lg = _lg(spark, path)
    return H.lot_reconciliation(lg.raw["positions"], lg.raw["lots"], lg.raw["txns"], lg.accounts, lg.securities)


def missing_rates(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return H.missing_rates(lg.accounts, lg.holdings, lg.rates, lg.base, lg.as_of)


def hygiene_summary(spark, path, as_of=AS_OF, start=None, end=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return H.hygiene_summary(lg, *lg.period(start, end))


def book_status(spark, path) -> DataFrame:
    lg = _lg(spark, path)
    return H.book_status(lg.raw["book_meta"], lg.raw["accounts"], lg.transactions)


def book_health(spark, path, as_of=AS_OF) -> DataFrame:
    return H.book_health(_lg(spark, path, as_of))


# -- budgets and cash ----------------------------------------------------------------------
def budget_targets(spark, path) -> DataFrame:
    raw = read_tables(spark, path, BUDGET_TABLES)
    return B.budget_targets(B.budget_items(raw["budgets"], raw["budget_items"]), raw["budget_item_targets"],
                            _lg(spark, path).categories)


def budget_vs_actual(spark, path, as_of=AS_OF) -> DataFrame:
    lg, raw = _lg(spark, path, as_of), read_tables(spark, path, BUDGET_TABLES)
    return B.budget_vs_actual(B.budget_items(raw["budgets"], raw["budget_items"]), raw["budget_item_targets"],
                              lg.categories, lg.splits_base, lg.as_of)


def bank_balance_check(spark, path) -> DataFrame:
    lg = _lg(spark, path)
    return C.bank_balance_check(lg.open_accounts, lg.transactions)


def cash_forecast(spark, path, as_of=AS_OF) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return C.cash_forecast(lg.transactions, lg.raw["txns"], lg.as_of)


# -- ad-hoc --------------------------------------------------------------------------------
def tagged_lines(spark, path, pattern: str = "vacation") -> DataFrame:
    return Q.tagged_lines(_lg(spark, path).splits, pattern)


def transfers_between(spark, path, account: str = "checking", other: str = "savings") -> DataFrame:
    return Q.transfers_between(_lg(spark, path).splits, account, other)


def account_balance_history(spark, path, pattern: str = "visa", as_of=AS_OF, start=None) -> DataFrame:
    lg = _lg(spark, path, as_of)
    return Q.account_balance_history(lg.monthly_balances, pattern, lg.period(start)[0])


def match_names(spark, path, pattern: str = "coffee") -> DataFrame:
    lg = _lg(spark, path)
    return Q.match_names(lg.categories, lg.payees, lg.user_tags, pattern)


# Open accounts per book and type, with what their banks last reported.
DEFAULT_FREE_QUERY = """
SELECT book_id, type, currency, count(*) AS accounts, sum(bank_reported_balance) AS reported
FROM q_account WHERE closed = 0 GROUP BY book_id, type, currency
"""


def free_sql(spark, path, query: str = DEFAULT_FREE_QUERY, as_of=AS_OF, start=None, end=None,
             base: str | None = None) -> DataFrame:
    lg = _lg(spark, path, as_of, base)
    return Q.free_sql(lg, query, *lg.period(start, end))
