"""The Ledger: raw tables of many books plus run parameters, and the relations built from them.

A ``Ledger`` holds the raw DataFrames and the run's parameters (reporting
date, optional base-currency override, provider preferences). Each
normalized relation is a lazily built DataFrame, created once per Ledger
and shared by every report that asks for it; nothing is computed until a
report's DataFrame is acted on. Nothing loops over books on the driver:
every relation holds all books and carries ``book_id``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.core import add_months, epoch_between, to_date
from sparkledger.functions.store import materialize
from sparkledger.operators import entities as E
from sparkledger.operators import networth as W
from sparkledger.operators import normalize as N
from sparkledger.operators import rates as X
from sparkledger.sources import rate_payloads as S
from sparkledger.sources.tables import read_tables

# Reporting day the bundled example books are closed at; pass ``as_of`` for any other day.
DEFAULT_AS_OF = dt.date(2026, 9, 6)


class Ledger:
    """Normalized relations of every book in a set of raw tables."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                 base: str | None = None, rate_preferences: dict[str, str] | None = None, rates: DataFrame | None = None):
        self.spark = spark
        self.raw = tables
        self.as_of = to_date(as_of)
        self.base_override = base
        self.rate_preferences = rate_preferences or {}
        if rates is not None:  # a stored rate table: no payload is parsed
            self.rates = rates

    @classmethod
    def load(cls, spark: SparkSession, path: str, **kwargs) -> "Ledger":
        """Read the raw tables under ``path`` (one ``<table>.parquet`` each)."""
        return cls(spark, read_tables(spark, path), **kwargs)

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Ledger", **kwargs) -> "Ledger":
        """The ledger itself, or that of a landing folder; ``kwargs`` only count for a folder."""
        return source if isinstance(source, cls) else cls.load(spark, source, **kwargs)

    def keep(self, root: str, *relations: str) -> None:
        """Store relations under ``root``, so that all later reports read them instead of deriving them again."""
        for name in relations:
            getattr(self, name).write.mode("overwrite").parquet(f"{root}/{name}")
            setattr(self, name, self.spark.read.parquet(f"{root}/{name}"))

    def period(self, start=None, end=None) -> tuple[dt.date, dt.date]:
        """An inclusive period; the default is the twelve months to ``as_of``."""
        end = to_date(end) if end is not None else self.as_of
        start = to_date(start) if start is not None else add_months(end, -12)
        return start, end

    # -- registry ---------------------------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        return E.entity_map(self.raw["book_meta"])

    @cached_property
    def base(self) -> DataFrame:
        return E.base_currency(self.raw["book_meta"], self.raw["accounts"], self.base_override)

    @cached_property
    def registry(self) -> DataFrame:
        return E.connect_books(self.raw["book_meta"], self.raw["accounts"], self.raw["txns"], self.base)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.registry.where(F.col("status") == "ok").select("book_id")

    # -- ledger relations ---------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        return N.accounts_view(self.raw["accounts"])

    @cached_property
    def open_accounts(self) -> DataFrame:
        return N.open_accounts(self.accounts)

    @cached_property
    def categories(self) -> DataFrame:
        return materialize(N.category_tree(self.raw["tags"], self.entities))

    @cached_property
    def user_tags(self) -> DataFrame:
        return N.user_tags(self.raw["tags"], self.entities)

    @cached_property
    def payees(self) -> DataFrame:
        return N.payee_list(self.raw["payees"])

    @cached_property
    def securities(self) -> DataFrame:
        return N.security_list(self.raw["securities"])

    @cached_property
    def transactions_full(self) -> DataFrame:
        return N.transactions_view(self.raw["txns"], self.accounts, self.raw["payees"], self.entities)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.transactions_full.select(*N.TRANSACTION_COLUMNS)

    def transactions_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Transactions dated from ``start`` to ``end``; the period reaches the scan of the raw headers."""
        txns = self.raw["txns"].where(epoch_between("zentereddate", start, end))
        return N.transactions_view(txns, self.accounts, self.raw["payees"], self.entities).select(*N.TRANSACTION_COLUMNS)

    @cached_property
    def scheduled(self) -> DataFrame:
        return N.scheduled_transactions(self.raw["txns"], self.raw["accounts"], self.raw["payees"],
                                        self.entities)

    @cached_property
    def lines(self) -> DataFrame:
        """Split lines without transfer targets or tag text (cheaper for reports)."""
        return N.split_lines(self.raw["txn_lines"], self.transactions, self.categories)

    @cached_property
    def transfers(self) -> DataFrame:
        return N.resolve_transfers(self.lines, self.raw["txn_lines"], self.raw["txns"], self.raw["accounts"])

    @cached_property
    def split_tags(self) -> DataFrame:
        return N.split_tags(self.lines, self.raw["tags"], self.entities)

    @cached_property
    def splits(self) -> DataFrame:
        return N.splits_view(self.lines, self.transfers, self.split_tags)

    @cached_property
    def daily_quotes(self) -> DataFrame:
        return N.daily_quotes(self.raw["price_quotes"])

    @cached_property
    def latest_quotes(self) -> DataFrame:
        return N.latest_quotes(self.daily_quotes)

    @cached_property
    def investment_transactions(self) -> DataFrame:
        return N.investment_transactions(self.transactions_full, self.raw["positions"], self.securities,
                                         self.raw["txn_lines"], self.raw["tags"])

    # -- rates ---------------------------------------------------------------
    @cached_property
    def payloads(self) -> DataFrame:
        return self.raw["rate_payloads"]

    @cached_property
    def provider_series(self) -> DataFrame:
        return materialize(S.provider_series(self.payloads))

    @cached_property
    def book_rates(self) -> DataFrame:
        return X.book_rates(self.raw["fx_quotes"])

    @cached_property
    def required_rates(self) -> DataFrame:
        return X.required_rates(self.accounts, self.holding_positions, self.transactions, self.base, self.as_of)

    @cached_property
    def selected_series(self) -> DataFrame:
        return materialize(X.select_rate_series(self.required_rates, self.provider_series, self.as_of,
                                                self.rate_preferences))

    @cached_property
    def provider_rates(self) -> DataFrame:
        return X.provider_rows(self.selected_series, self.provider_series)

    @cached_property
    def primary_rates(self) -> DataFrame:
        return materialize(X.primary_rates(self.provider_rates, self.raw["fx_quotes"]))

    @cached_property
    def rates(self) -> DataFrame:
        return materialize(X.derive_rates(self.primary_rates, self.base))

    @cached_property
    def latest_rates(self) -> DataFrame:
        return X.latest_rates(self.rates)

    @cached_property
    def splits_base(self) -> DataFrame:
        return X.convert(self.lines, self.rates, self.base, "date", "amount")

    def splits_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Converted lines of a period: from the relation of all lines if this ledger has it, else from the period's headers alone."""
        if "splits_base" in self.__dict__:
            return self.splits_base.where(F.col("date").between(F.lit(start), F.lit(end)))
        lines = N.split_lines(self.raw["txn_lines"], self.transactions_between(start, end), self.categories)
        return X.convert(lines, self.rates, self.base, "date", "amount")

    @cached_property
    def transaction_rates(self) -> DataFrame:
        return X.transaction_rates(self.splits_base)

    @cached_property
    def trade_rates(self) -> DataFrame:
        """Rates of investment transactions; only their lines are converted."""
        return X.transaction_rates(self.splits_base.where(F.col("kind") == "investment"))

    # -- balances and holdings --------------------------------------------------
    @cached_property
    def holding_positions(self) -> DataFrame:
        return W.holding_positions(self.raw["positions"], self.raw["lots"], self.open_accounts,
                                   self.securities, self.latest_quotes)

    @cached_property
    def holdings(self) -> DataFrame:
        return W.holdings(self.holding_positions, self.latest_rates, self.base)

    @cached_property
    def monthly_balances(self) -> DataFrame:
        return W.monthly_balances(self.accounts, self.transactions, self.rates, self.base, self.as_of)

    @cached_property
    def cash_to_date(self) -> DataFrame:
        """Per account: the sum of non-scheduled amounts dated on or before ``as_of``."""
        return (self.transactions.where((F.col("kind") != "scheduled") & (F.col("date") <= F.lit(self.as_of)))
                .groupBy("book_id", "account_id").agg(F.sum("amount").alias("cash")))
