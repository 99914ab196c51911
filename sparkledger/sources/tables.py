"""Raw ledger tables: declared schemas and readers.

Each book is a desktop finance app's object store exported to columnar
tables, many books side by side. Every ledger table carries ``book_id`` and
is keyed by ``(book_id, z_pk)``; ids repeat across books. Rows are read with
their declared schema (never inferred). Ledger tables hold no row twice;
provider responses may, and are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 6)
RATE = T.DecimalType(19, 12)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_KEY = (("book_id", T.LongType()), ("z_pk", T.LongType()), ("z_ent", T.IntegerType()),
        ("z_deletioncount", T.IntegerType()))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "book_meta": _schema(("book_id", T.LongType()), ("section", T.StringType()),
                         ("z_name", T.StringType()), ("z_ent", T.IntegerType()),
                         ("z_stringvalue", T.StringType())),
    "accounts": _schema(*_KEY, ("zname", T.StringType()), ("ztypename", T.StringType()),
                        ("zcurrency", T.StringType()), ("zclosed", T.IntegerType()),
                        ("zactive", T.IntegerType()), ("zfinancialinstitution", T.LongType()),
                        ("zcreditlimit", MONEY), ("zonlinebankingledgerbalanceamount", MONEY),
                        ("zonlinebankinglastconnectedtimestamp", T.DoubleType()),
                        ("znotes", T.StringType())),
    "tags": _schema(*_KEY, ("zname", T.StringType()), ("zuserdescription", T.StringType()),
                    ("zparentcategory", T.LongType()), ("ztype", T.IntegerType()),
                    ("zhidden", T.IntegerType()), ("ztaxrefus", T.IntegerType()),
                    ("ztaxrefca", T.IntegerType())),
    "payees": _schema(*_KEY, ("zname", T.StringType())),
    "txns": _schema(*_KEY, ("zsourceid", T.LongType()), ("zaccount", T.LongType()),
                    ("zuserpayee", T.LongType()), ("zposition", T.LongType()),
                    ("zfitransaction", T.LongType()), ("zentereddate", T.DoubleType()),
                    ("zposteddate", T.DoubleType()), ("zamount", MONEY), ("zcostbasis", MONEY),
                    ("zcommission", MONEY), ("zunits", QTY), ("ztype", T.IntegerType()),
                    ("zreconcilestatus", T.IntegerType()),
                    ("zexcludefromreports", T.IntegerType()), ("znote", T.StringType()),
                    ("zchecknumber", T.StringType()), ("zrecurrencejson", T.StringType())),
    "txn_lines": _schema(*_KEY, ("zsourceid", T.LongType()), ("zparent", T.LongType()),
                         ("zcategorytag", T.LongType()), ("zsequencenumber", T.IntegerType()),
                         ("zamount", MONEY), ("znote", T.StringType()),
                         ("ztransfer", T.StringType()),
                         ("user_tags", T.ArrayType(T.LongType(), True))),
    "securities": _schema(*_KEY, ("zname", T.StringType()), ("zticker", T.StringType()),
                          ("zcurrency", T.StringType()), ("zissuetype", T.StringType()),
                          ("zassetclass", T.StringType()), ("ztype", T.IntegerType()),
                          ("zwatchlist", T.IntegerType())),
    "positions": _schema(*_KEY, ("zaccount", T.LongType()), ("zsecurity", T.LongType())),
    "lots": _schema(*_KEY, ("zposition", T.LongType()), ("zlatestunits", QTY),
                    ("zlatestcostbasis", MONEY), ("zacquisitiondate", T.DoubleType())),
    "price_quotes": _schema(*_KEY, ("zsecurity", T.LongType()), ("zquotedate", T.DoubleType()),
                            ("zclosingprice", QTY)),
    "fx_quotes": _schema(*_KEY, ("zfromcurrency", T.StringType()), ("ztocurrency", T.StringType()),
                         ("zquotedate", T.DoubleType()), ("zexchangerate", RATE),
                         ("zmanualexchangerate", RATE)),
    "rate_payloads": _schema(("payload_id", T.LongType()), ("provider", T.StringType()),
                             ("request", T.StringType()), ("from_ccy", T.StringType()),
                             ("to_ccy", T.StringType()), ("fetched_at", T.TimestampType()),
                             ("body", T.StringType())),
    "budgets": _schema(*_KEY, ("zname", T.StringType())),
    "budget_items": _schema(*_KEY, ("zbudget", T.LongType()), ("zcategorytag", T.LongType())),
    "budget_item_targets": _schema(*_KEY, ("zlineitem", T.LongType()), ("zeffectivedatenum", T.IntegerType()),
                                   ("zamount", MONEY)),
}

# Tables that may hold a row more than once, with the columns in which its copies are equal.
COPY_KEYS: dict[str, list[str]] = {"rate_payloads": ["payload_id"]}

# Tables that a landing may lack; only the budget reports read them.
BUDGET_TABLES = ["budgets", "budget_items", "budget_item_targets"]


def read_table(spark: SparkSession, path: str, name: str, dedupe: bool = True) -> DataFrame:
    """Read one raw table ``{path}/{name}.parquet`` with its declared schema.

    With ``dedupe`` the copies of a payload are kept once. The ledger tables hold
    no row twice and are read as they are, so filters reach their scans.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")
    if dedupe and name in COPY_KEYS:
        df = df.dropDuplicates(COPY_KEYS[name])
    return df


def read_tables(spark: SparkSession, path: str, names=None, dedupe: bool = True) -> dict[str, DataFrame]:
    """Read raw tables of a landing folder into a name -> DataFrame dict; by default all but the budget tables."""
    names = names or [n for n in RAW_SCHEMAS if n not in BUDGET_TABLES]
    return {n: read_table(spark, path, n, dedupe) for n in names}
