"""Jobs that store their results: book registry, rate sync, ledger views, rebase and exports.

Each job writes under ``out`` (default: ``<spark.sql.warehouse.dir>/sparkledger/<job>``)
and returns its stored result read back, so what a caller sees is what was
written. Reruns overwrite: whole tables for the registry and rate tables,
only the rerun books' partitions for ledger views. A job never deletes
anything it did not write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkledger.functions.core import live
from sparkledger.functions.store import materialize
from sparkledger.operators import entities as E
from sparkledger.operators import rates as X
from sparkledger.operators import spending as P
from sparkledger.plans import reports as R
from sparkledger.plans.ledger import DEFAULT_AS_OF, Ledger
from sparkledger.sources import app_files as A
from sparkledger.sources import export as O
from sparkledger.sources import rate_payloads as S
from sparkledger.sources.tables import RATE


def output_dir(spark: SparkSession, out: str | None, job: str) -> str:
    """``out`` itself, or the job's folder under the session's warehouse directory."""
    if out:
        return out.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/sparkledger/{job}"


REGISTRY_SCHEMA = "book_id bigint, status string, reason string, base_currency string, accounts bigint, transactions bigint"


def connect_books(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Register every landed book: accept it, or reject it with a reason.

    Writes ``registry`` (every book) and ``rejects`` (rejected books and
    reasons), replacing earlier runs, and returns the stored registry.
    """
    root = output_dir(spark, out, "books")
    lg = Ledger.load(spark, path)
    reg = lg.registry
    reg.write.mode("overwrite").parquet(f"{root}/registry")
    stored = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root}/registry")
    stored.where(F.col("status") == "rejected").select("book_id", "reason") \
        .write.mode("overwrite").parquet(f"{root}/rejects")
    return stored


FILE_SCHEMA = ("file_id bigint, path string, status string, reason string, base_currency string, table_count bigint, row_count bigint, "
               "accounts bigint, transactions bigint")


def ingest_app_files(spark: SparkSession, files: DataFrame, out: str | None = None) -> DataFrame:
    """Load the tables of every usable app file, and register all files; return the stored registry.

    ``files`` has file_id, path and content. Writes ``tables/<name>`` with the
    rows of all usable files, ``registry`` with one row per file, and
    ``rejects`` with the unusable ones and their reasons. A rerun replaces them.
    """
    root = output_dir(spark, out, "app_files")
    contents = f"{root}/contents"
    A.read_app_files(files).write.mode("overwrite").parquet(contents)
    found = spark.read.schema(A.CONTENT_SCHEMA).parquet(contents)
    raw = A.ledger_tables(spark, f"{root}/tables", A.write_tables(found, f"{root}/tables"))

    sizes = found.where("name is not null").groupBy("file_id").agg(
        F.countDistinct("name").alias("table_count"), F.sum(F.size("rows")).alias("row_count"))
    kinds = E.entity_map(raw["book_meta"])
    accounts = live(raw["accounts"]).groupBy("book_id").agg(F.count("*").alias("accounts"))
    transactions = (live(raw["txns"]).join(kinds, "book_id").where("z_ent = ent_cashflow or z_ent = ent_investment")
                    .groupBy("book_id").agg(F.count("*").alias("transactions")))
    registry = found.where("name is null").select("file_id", "path", "reason").join(sizes, "file_id", "left")
    for table in (E.base_currency(raw["book_meta"], raw["accounts"]).drop("source"), accounts, transactions):
        registry = registry.join(table.withColumnRenamed("book_id", "file_id"), "file_id", "left")
    counts = [F.when(F.col("reason").isNull(), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("table_count", "row_count", "accounts", "transactions")]
    (registry.select("file_id", "path", F.when(F.col("reason").isNull(), "ok").otherwise("rejected").alias("status"), "reason", "base_currency", *counts)
     .write.mode("overwrite").parquet(f"{root}/registry"))
    stored = spark.read.schema(FILE_SCHEMA).parquet(f"{root}/registry")
    stored.where("status = 'rejected'").select("file_id", "path", "reason").write.mode("overwrite").parquet(f"{root}/rejects")
    return stored


def ingest_books(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Register the app files that a landing holds in its table ``app_files``."""
    return ingest_app_files(spark, spark.read.parquet(f"{path}/app_files.parquet"), out)


RATE_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("rate", RATE),
                            T.StructField("source", T.StringType()), T.StructField("book_id", T.LongType()),
                            T.StructField("from_ccy", T.StringType()), T.StructField("to_ccy", T.StringType())])


def _write_rates(rates: DataFrame, where: str, folders: bool = False) -> None:
    """Store a rate table sorted by book, pair and date; with ``folders``, each book and pair has its own.

    Many books make very many folders, so only a table that others look into has them.
    """
    keys = ["book_id", "from_ccy", "to_ccy"]
    writer = rates.repartition(*keys).sortWithinPartitions(*keys, "date").write.mode("overwrite")
    (writer.partitionBy(*keys) if folders else writer).parquet(where)


def _read_rates(spark, where: str) -> DataFrame:
    return spark.read.schema(RATE_SCHEMA).parquet(where).select(*X.RATE_COLUMNS)


def sync_rates(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, out: str | None = None,
               preferences: dict[str, str] | None = None) -> DataFrame:
    """Rebuild every accepted book's rate table from landed payloads and the book's quotes.

    Writes the rate table partitioned by book and pair, coverage per pair and
    source, and the malformed CSV line counts per payload. The table is
    rebuilt whole on every run.
    """
    root = output_dir(spark, out, "rates")
    lg = Ledger.of(spark, path, as_of=as_of, rate_preferences=preferences)
    rates = lg.rates.join(lg.accepted, "book_id", "left_semi")
    _write_rates(rates, f"{root}/rates", folders=True)
    stored = _read_rates(spark, f"{root}/rates")
    X.rate_coverage(stored).write.mode("overwrite").parquet(f"{root}/coverage")
    S.csv_rejects(lg.payloads).write.mode("overwrite").parquet(f"{root}/payload_rejects")
    return stored


def ledger_relations(lg: Ledger) -> dict[str, DataFrame]:
    """The stored ledger relations, by name."""
    return {
        "account": lg.accounts, "category": lg.categories, "tag": lg.user_tags, "payee": lg.payees,
        "security": lg.securities, "transaction": lg.transactions, "split": lg.splits,
        "split_base": lg.splits_base, "quote": lg.daily_quotes, "quote_latest": lg.latest_quotes,
        "holding": lg.holdings, "investment_transaction": lg.investment_transactions,
        "balance_monthly": lg.monthly_balances, "scheduled": lg.scheduled,
    }


def build_ledger_views(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Store each normalized relation for the accepted books and count rows per book.

    Each relation is one table, which a rerun replaces whole: a book that no
    longer has rows keeps none of its old ones. Relations with no rows for a
    book still report 0. Transactions and split lines, from which most others
    derive, are stored first, under ``shared``.
    """
    root = output_dir(spark, out, "views")
    lg = Ledger.load(spark, path, as_of=as_of)
    lg.keep(f"{root}/shared", "transactions_full", "lines")
    accepted = lg.accepted
    rels = ledger_relations(lg)
    counts = []
    for name, df in rels.items():
        target = f"{root}/{name}"
        df.join(accepted, "book_id", "left_semi").write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target).join(accepted, "book_id", "left_semi")
        counts.append(stored.groupBy("book_id").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("relation", F.lit(name)))
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    spine = accepted.select("book_id", F.explode(F.array(*[F.lit(n) for n in rels])).alias("relation"))
    return (spine.join(found, ["book_id", "relation"], "left")
            .select("book_id", "relation", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


REBASE_COLUMNS = ["book_id", "id", "currency", "amount", "base_currency", "fx_rate", "amount_base"]


def rebase_ledger(spark: SparkSession, path: str, base: str = "EUR", as_of=DEFAULT_AS_OF,
                  out: str | None = None) -> DataFrame:
    """Switch every book to ``base``: rebuild rates through it and reconvert all split lines.

    Stores the new base per book and the rebuilt rate table, then converts
    the lines against the stored rates.
    """
    root = output_dir(spark, out, "rebase")
    lg = Ledger.load(spark, path, as_of=as_of, base=base)
    lg.base.write.mode("overwrite").parquet(f"{root}/base")
    _write_rates(lg.rates, f"{root}/rates")
    stored_base = spark.read.schema("book_id bigint, base_currency string, source string").parquet(f"{root}/base")
    stored_rates = _read_rates(spark, f"{root}/rates")
    return X.convert(lg.lines, stored_rates, stored_base, "date", "amount").select(*REBASE_COLUMNS)


REPORT_SCHEMA = "book_id bigint, category string, lines bigint, spent_base decimal(18,0), share_pct double"


def export_report(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the category spending report as CSV (with header) and JSON lines; return the CSV read back."""
    root = output_dir(spark, out, "report")
    lg = Ledger.load(spark, path, as_of=as_of)
    report = P.spending_by_category(lg.splits_base, *lg.period())
    O.write_report(report, root)
    return O.read_report_csv(spark, f"{root}/csv", REPORT_SCHEMA)


def export_rate_series(spark: SparkSession, path: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Store each book's rate table as one ``date,rate,source`` CSV file per pair; return it read back."""
    root = output_dir(spark, out, "rate_series")
    lg = Ledger.of(spark, path, as_of=as_of)
    O.write_rate_series(lg.rates, root)
    return O.read_rate_series(spark, root)


def check_rate_series(spark: SparkSession, path: str | Ledger, files: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Load the per-pair rate files under ``files`` into a stored rate table, and compare it with a fresh sync.

    One row per accepted book and pair, with the numbers of dates that are the
    same, changed, added by the sync or lost. The loaded table is
    ``loaded`` under ``out`` and can serve reports as the rates of a ``Ledger``.
    """
    root = output_dir(spark, out, "rate_check")
    lg = Ledger.of(spark, path, as_of=as_of)
    _write_rates(O.read_rate_series(spark, files), f"{root}/loaded")
    loaded = _read_rates(spark, f"{root}/loaded").join(lg.accepted, "book_id", "left_semi")
    return X.compare_rates(loaded, sync_rates(spark, lg, out=f"{root}/fresh"))


#: The standard reports of a publication; each is written under its function's name.
PUBLISHED = [
    R.spending_by_category, R.spending_by_category_month, R.spending_by_payee, R.spending_trend, R.recurring_charges, R.price_increases,
    R.largest_expenses, R.income_vs_expense, R.net_worth_by_account, R.net_worth_by_type, R.currency_exposure, R.net_worth_history,
    R.portfolio, R.allocation, R.unrealized_by_lot, R.security_return, R.dividends_by_year, R.investment_activity, R.uncategorized,
    R.possible_duplicates, R.one_legged_transfers, R.stale_accounts, R.old_uncleared, R.stale_prices, R.lot_reconciliation, R.missing_rates,
    R.hygiene_summary]


def publish_reports(spark: SparkSession, path: str | Ledger, as_of=DEFAULT_AS_OF, out: str | None = None, reports=None) -> DataFrame:
    """Refresh the rates once, then write every standard report of all accepted books as CSV and as JSON lines.

    Rates and the relations that most reports share are stored first, under
    ``rates`` and ``relations``; each report then goes to ``reports/<name>``.
    Reports read the stored rates from a copy without a folder per book and
    pair, since each of them would open all those files again.
    Returns, per report and accepted book, the number of rows read back from
    the CSV files, also where it is 0. A rerun replaces all files.
    """
    root = output_dir(spark, out, "publication")
    source = Ledger.of(spark, path, as_of=as_of)
    _write_rates(sync_rates(spark, source, out=f"{root}/rates"), f"{root}/relations/rates")
    lg = Ledger(spark, source.raw, as_of=source.as_of, rates=_read_rates(spark, f"{root}/relations/rates"))
    lg.keep(f"{root}/relations", "registry", "latest_rates", "transactions_full", "lines", "splits_base", "holdings")
    accepted, counts = lg.accepted, []
    for report in reports or PUBLISHED:
        name, rows = report.__name__, materialize(report(spark, lg).join(accepted, "book_id", "left_semi"))
        O.write_report(rows, f"{root}/reports/{name}")
        back = O.read_report_csv(spark, f"{root}/reports/{name}/csv", rows.schema)
        counts.append(back.groupBy("book_id").count().select(F.lit(name).alias("report"), "book_id", "count"))
        rows.unpersist()
    names = F.explode(F.array(*[F.lit(r.__name__) for r in reports or PUBLISHED])).alias("report")
    return (accepted.select(names, "book_id").join(reduce(DataFrame.unionByName, counts), ["report", "book_id"], "left")
            .select("report", "book_id", F.coalesce("count", F.lit(0)).alias("row_count")))
