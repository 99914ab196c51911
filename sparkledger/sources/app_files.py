"""The app's own data files, opened inside tasks: one SQLite database per household.

Every file is read by itself from a copy in memory, so a bad file only rejects
itself and no file is ever changed. What the files hold is stored as one table
per table name, with the id of the file in front, and can be read as the raw
tables that a ``Ledger`` takes.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.operators.entities import REQUIRED_ENTITIES
from sparkledger.sources.tables import RAW_SCHEMAS

_MAGIC = b"SQLite format 3"
#: Rows of a table that a task puts out together.
CHUNK_ROWS = 1000
CONTENT_SCHEMA = "file_id bigint, path string, reason string, name string, types map<string,string>, rows array<map<string,string>>"
_ARROW = pa.schema([
    ("file_id", pa.int64()), ("path", pa.string()), ("reason", pa.string()), ("name", pa.string()),
    ("types", pa.map_(pa.string(), pa.string())), ("rows", pa.list_(pa.map_(pa.string(), pa.string())))])
#: The app's names of the tables that a ledger is made of.
APP_TABLES = {
    "accounts": "ZACCOUNT", "tags": "ZTAG", "payees": "ZUSERPAYEE", "txns": "ZTRANSACTION", "txn_lines": "ZCASHFLOWTRANSACTIONENTRY",
    "securities": "ZSECURITY", "positions": "ZPOSITION", "lots": "ZLOT", "price_quotes": "ZSECURITYQUOTE", "fx_quotes": "ZFOREXQUOTE",
    "budgets": "ZBUDGET", "budget_items": "ZBUDGETLINEITEM", "budget_item_targets": "ZBUDGETTARGET"}


def _text(value) -> str | None:
    if isinstance(value, bytes):
        return value.hex()
    return None if value is None else str(value)


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _open(content: bytes) -> sqlite3.Connection:
    db = sqlite3.connect(":memory:")
    db.text_factory = lambda raw: raw.decode("utf-8", "replace")
    # a file left in write-ahead mode names a log, which a copy in memory cannot have
    db.deserialize(content[:18] + b"\1\1" + content[20:])
    return db


def _fault(content: bytes) -> str | None:
    """Why a file cannot be used, if so. All its tables are read to the end."""
    if not content.startswith(_MAGIC):
        return "not a database"
    db = None
    try:
        db = _open(content)
        names = _table_names(db)
        for name in names:
            for _ in db.execute(f"SELECT * FROM {_quoted(name)}"):
                pass
        if "ZACCOUNT" not in names:
            return "no account table"
        found = {row[0] for row in db.execute("SELECT Z_NAME FROM Z_PRIMARYKEY")} if "Z_PRIMARYKEY" in names else set()
        missing = [name for name in REQUIRED_ENTITIES if name not in found]
        return "missing entity: " + ", ".join(missing) if missing else None
    except (sqlite3.Error, OverflowError, MemoryError):
        return "unreadable"
    finally:
        if db is not None:
            db.close()


def _table_names(db: sqlite3.Connection) -> list[str]:
    return [row[0] for row in db.execute("SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite\\_%' ESCAPE '\\' ORDER BY name")]


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            file_id, path, content = (batch.column(c)[k].as_py() for c in ("file_id", "path", "content"))
            reason = _fault(content or b"")
            yield pa.RecordBatch.from_pylist([{"file_id": file_id, "path": path, "reason": reason}], _ARROW)
            if reason:
                continue
            db = _open(content)
            for name in _table_names(db):
                types = [(row[1], row[2].upper()) for row in db.execute(f"PRAGMA table_info({_quoted(name)})")]
                rows, first = db.execute(f"SELECT * FROM {_quoted(name)}"), True
                while (part := rows.fetchmany(CHUNK_ROWS)) or first:
                    first = False
                    cells = [[(c, _text(v)) for (c, _), v in zip(types, row)] for row in part]
                    yield pa.RecordBatch.from_pylist([{"file_id": file_id, "path": path, "name": name, "types": types, "rows": cells}], _ARROW)
            db.close()


def read_app_files(files: DataFrame) -> DataFrame:
    """What files hold: for each file one row with a null ``name`` and the ``reason`` to reject it, if any.

    A usable file has further rows, each with a table's name, its columns with
    their declared types, and up to a thousand of its rows as text; a blob is
    written in hexadecimal. ``files`` has file_id, path and content; a null
    content counts as empty. A file must fit into a task's memory three times.
    """
    return files.select(F.col("file_id").cast("long").alias("file_id"), "path", "content").mapInArrow(_contents, CONTENT_SCHEMA)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of all ledgers under a folder, as ``read_app_files`` takes them; a file's id is a hash of its path."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "data").load(folder)
    return found.select(F.xxhash64("path").alias("file_id"), "path", "content")


def _cast(value, declared: str):
    """A column of the type that a database declares, as SQLite itself reads such declarations."""
    if "INT" in declared:
        return value.try_cast("bigint")
    if "BLOB" in declared:
        return F.unhex(value)
    if "CHAR" in declared or "TEXT" in declared or "CLOB" in declared or not declared:
        return value
    return value.try_cast("decimal(38,12)") if re.match("DECIMAL|NUMERIC", declared) else value.try_cast("double")


def write_tables(contents: DataFrame, root: str) -> list[str]:
    """Write every table of the usable files under ``root``, one folder per name, with file_id in front; return the names.

    Where files declare a column differently, it stays text.
    """
    columns = (contents.where("name is not null").select("name", F.explode("types").alias("column", "type")).distinct()
               .groupBy("name", "column").agg(F.sort_array(F.collect_set("type")).alias("types")).orderBy("name", "column").collect())
    names = sorted({row["name"] for row in columns})
    for name in names:
        cells = contents.where(F.col("name") == name).select("file_id", F.explode("rows").alias("_cells"))
        typed = [_cast(F.col("_cells")[row["column"]], row["types"][0] if len(row["types"]) == 1 else "").alias(row["column"])
                 for row in columns if row["name"] == name]
        cells.select("file_id", *typed).write.mode("overwrite").parquet(f"{root}/{name}")
    return names


def ledger_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Stored tables as the raw tables that a ``Ledger`` takes, each file being a book.

    Tables and columns that no file has are empty. Links from lines to user
    tags are found by their columns, whose names carry entity numbers. There
    are no provider responses among them: ``rate_payloads`` is empty.
    """
    def stored(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{root}/{name}").withColumnRenamed("file_id", "book_id") if name in names else None

    def shaped(table: DataFrame | None, name: str) -> DataFrame:
        if table is None:
            return spark.createDataFrame([], RAW_SCHEMAS[name])
        have = {c.lower(): c for c in table.columns}
        for landed, app in (("z_deletioncount", "zdeletioncount"), ("zsourceid", "zquickenid")):
            have.setdefault(landed, have.get(app))
        return table.select(*[(F.col(f"`{have[f.name]}`").try_cast(f.dataType) if have.get(f.name) else F.lit(None).cast(f.dataType)).alias(f.name)
                              for f in RAW_SCHEMAS[name]])

    tables = {name: shaped(stored(app), name) for name, app in APP_TABLES.items()}
    tables["rate_payloads"] = shaped(None, "rate_payloads")
    meta = [shaped(None, "book_meta")]
    for app, section, extra in (("Z_PRIMARYKEY", "entity", {"z_name": "Z_NAME", "z_ent": "Z_ENT"}),
                                ("ZDOCUMENTPROPERTY", "property", {"z_name": "ZNAME", "z_stringvalue": "ZSTRINGVALUE"})):
        if app in names:
            table = stored(app)
            meta.append(shaped(table.select("book_id", F.lit(section).alias("section"), *[F.col(c).alias(n) for n, c in extra.items() if c in table.columns]), "book_meta"))
    tables["book_meta"] = meta[0] if len(meta) == 1 else meta[1] if len(meta) == 2 else meta[1].unionByName(meta[2])
    for name in names:
        table = stored(name)
        line = next((c for c in table.columns if re.fullmatch(r"Z_\d+CASHFLOWTRANSACTIONENTRIES", c)), None)
        tag = next((c for c in table.columns if re.fullmatch(r"Z_\d+USERTAGS", c)), None)
        if line and tag:
            links = table.groupBy("book_id", F.col(line).cast("long").alias("z_pk")).agg(F.sort_array(F.collect_set(F.col(tag).cast("long"))).alias("_tags"))
            tables["txn_lines"] = (tables["txn_lines"].join(links, ["book_id", "z_pk"], "left")
                                   .withColumn("user_tags", F.coalesce("_tags", "user_tags")).select(*RAW_SCHEMAS["txn_lines"].names))
    return tables
