"""App files opened inside tasks: sound ones are loaded, each bad one is rejected with its reason."""

from __future__ import annotations

import sqlite3
import tempfile

from sparkledger.plans import jobs
from sparkledger.plans.ledger import Ledger
from sparkledger.sources import app_files

NAMES = ["CashFlowTransaction", "InvestmentTransaction", "CategoryTag", "UserTag"]


def database(names=NAMES, accounts=True, currency="EUR", wal=False, padding=0) -> bytes:
    """A household's file, made up for the test."""
    db = sqlite3.connect(":memory:")
    db.execute("CREATE TABLE Z_PRIMARYKEY (Z_ENT INTEGER PRIMARY KEY, Z_NAME VARCHAR)")
    db.executemany("INSERT INTO Z_PRIMARYKEY VALUES (?, ?)", [(70 + NAMES.index(n), n) for n in names])
    db.execute("CREATE TABLE ZDOCUMENTPROPERTY (Z_PK INTEGER PRIMARY KEY, ZNAME VARCHAR, ZSTRINGVALUE VARCHAR)")
    db.execute("INSERT INTO ZDOCUMENTPROPERTY VALUES (1, 'homeCurrencyCode', ?)", (currency,))
    if accounts:
        db.execute("CREATE TABLE ZACCOUNT (Z_PK INTEGER PRIMARY KEY, Z_ENT INTEGER, ZDELETIONCOUNT INTEGER, ZNAME VARCHAR, ZCURRENCY VARCHAR, ZICON BLOB)")
        db.executemany("INSERT INTO ZACCOUNT VALUES (?, 1, ?, ?, ?, x'00ff')", [(1, 0, "Café", "USD"), (2, 0, None, "CHF"), (3, 1, "old", "CHF"), (4, 0, "c", "CHF")])
        db.execute("CREATE TABLE ZTRANSACTION (Z_PK INTEGER PRIMARY KEY, Z_ENT INTEGER, ZDELETIONCOUNT INTEGER, ZACCOUNT INTEGER, ZENTEREDDATE TIMESTAMP, ZAMOUNT DECIMAL)")
        db.executemany("INSERT INTO ZTRANSACTION VALUES (?, ?, ?, 1, 43200.0, -12.5)", [(1, 70, 0), (2, 71, 0), (3, 72, 0), (4, 70, 1)])
        db.execute("CREATE TABLE ZCASHFLOWTRANSACTIONENTRY (Z_PK INTEGER PRIMARY KEY, Z_ENT INTEGER, ZDELETIONCOUNT INTEGER, ZPARENT INTEGER, ZAMOUNT DECIMAL, ZNOTE VARCHAR)")
        db.executemany("INSERT INTO ZCASHFLOWTRANSACTIONENTRY VALUES (?, 9, 0, 1, -12.5, ?)", [(1, "x" * padding), (2, None)])
        db.execute("CREATE TABLE Z_15USERTAGS (Z_15CASHFLOWTRANSACTIONENTRIES INTEGER, Z_76USERTAGS INTEGER)")
        db.executemany("INSERT INTO Z_15USERTAGS VALUES (1, ?)", [(8,), (7,)])
        db.execute("CREATE TABLE Z_9USERTAGS (Z_9REPORTS INTEGER, Z_76USERTAGS1 INTEGER)")
    db.commit()
    content = db.serialize()
    return content[:18] + b"\2\2" + content[20:] if wal else content


def test_bad_files_only_reject_themselves(spark):
    sound = database(padding=30_000)
    files = {
        1: sound, 2: database(wal=True, currency=""), 3: b"", 4: b"date,payee\n", 5: sound[:len(sound) // 2], 6: database(accounts=False),
        7: database(["UserTag", "InvestmentTransaction"]), 8: sound[:12_288] + b"\7" * 4096 + sound[16_384:], 9: b"SQLite format 3\0", 10: None}
    df = spark.createDataFrame([(k, f"ledgers/{k} é/data", v) for k, v in files.items()], "file_id long, path string, content binary")
    out = tempfile.mkdtemp(prefix="app-files-")
    rows = {r.file_id: tuple(r)[2:] for r in jobs.ingest_app_files(spark, df, out).collect()}
    bad = (None,) * 5
    assert rows[1] == ("ok", None, "EUR", 7, 4 + 1 + 4 + 4 + 2 + 2, 3, 2)
    assert rows[2] == ("ok", None, "CHF", 7, 17, 3, 2)
    assert rows[3] == rows[4] == rows[10] == ("rejected", "not a database", *bad)
    assert rows[5] == rows[8] == rows[9] == ("rejected", "unreadable", *bad)
    assert rows[6] == ("rejected", "no account table", *bad)
    assert rows[7] == ("rejected", "missing entity: CashFlowTransaction, CategoryTag", *bad)
    assert {r.file_id for r in spark.read.parquet(f"{out}/rejects").collect()} == set(rows) - {1, 2}
    accounts = spark.read.parquet(f"{out}/tables/ZACCOUNT")
    assert {r.file_id for r in accounts.collect()} == {1, 2}
    assert accounts.where("file_id = 1 and Z_PK = 1").select("ZNAME", "ZICON").first() == ("Café", b"\x00\xff")
    again = {r.file_id: tuple(r)[2:] for r in jobs.ingest_app_files(spark, df.where("file_id <> 2"), out).collect()}
    assert again == {k: v for k, v in rows.items() if k != 2}
    assert {r.file_id for r in spark.read.parquet(f"{out}/tables/ZACCOUNT").collect()} == {1}


def test_reports_run_on_loaded_files(spark):
    out = tempfile.mkdtemp(prefix="app-files-")
    df = spark.createDataFrame([(5, "a/data", database())], "file_id long, path string, content binary")
    names = app_files.write_tables(app_files.read_app_files(df), out)
    tables = app_files.ledger_tables(spark, out, names)
    ledger = Ledger(spark, tables)
    assert sorted((r.id, r.currency) for r in ledger.accounts.collect()) == [(1, "USD"), (2, "CHF"), (4, "CHF")]
    line = ledger.lines.where("id = 1").first()
    assert (line.book_id, str(line.date), str(line.amount), line.user_tags) == (5, "2001-01-01", "-12.50", [7, 8])
