"""One household's book with four accounts and eight transactions, made up for tests and small enough to add up by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sparkledger.plans.ledger import Ledger
from sparkledger.sources.tables import RAW_SCHEMAS

BOOK = 1
AS_OF = dt.date(2026, 9, 6)
CASH, SCHEDULED, TRADE = 79, 80, 81


def seconds(day: str) -> float:
    """Noon of a day, as the app stores it."""
    return (dt.date.fromisoformat(day) - dt.date(2001, 1, 1)).days * 86400.0 + 43200.0


def row(pk, ent=1, **values):
    return {"book_id": BOOK, "z_pk": pk, "z_ent": ent, "z_deletioncount": 0, **values}


def _txn(pk, ent, account, payee, day, amount, status=None, **more):
    return row(pk, ent, zsourceid=pk, zaccount=account, zuserpayee=payee, zentereddate=seconds(day), zamount=amount, zreconcilestatus=status,
               zexcludefromreports=0, **more)


def _line(pk, parent, category, amount, **more):
    return row(pk, 9, zsourceid=pk, zparent=parent, zcategorytag=category, zsequencenumber=0, zamount=amount, **more)


def golden_rows() -> dict[str, list[dict]]:
    names = {75: "CategoryTag", 76: "UserTag", CASH: "CashFlowTransaction", SCHEDULED: "SmartCashFlowTransaction", TRADE: "InvestmentTransaction"}
    return {
        "book_meta": [{"book_id": BOOK, "section": "entity", "z_name": n, "z_ent": e} for e, n in names.items()]
        + [{"book_id": BOOK, "section": "property", "z_name": "homeCurrencyCode", "z_stringvalue": "USD"}],
        "accounts": [row(k, zname=n, ztypename=t, zcurrency=c, zclosed=0, zactive=1, zfinancialinstitution=i) for k, n, t, c, i in (
            (1, "Checking", "CHECKING", "USD", 1), (2, "Euro Checking", "CHECKING", "EUR", None), (3, "Brokerage", "BROKERAGENORMAL", "USD", None),
            (4, "Credit Card", "CREDITCARD", "USD", 1))],
        "tags": [row(k, 75, zname=n, zparentcategory=p, ztype=t) for k, n, p, t in (
            (10, "Food", None, 1), (11, "Groceries", 10, 1), (12, "Salary", None, 2), (13, "Transfer", None, 3), (14, "Buy", None, 3),
            (15, "Dividend Income", None, 2))] + [row(20, 76, zname="vacation")],
        "payees": [row(k, zname=n) for k, n in ((30, "Grocer"), (31, "Employer"), (32, "Broker"))],
        "txns": [
            _txn(100, CASH, 1, 31, "2024-01-15", 3000, 1), _txn(101, CASH, 1, 30, "2024-01-20", -100, 1, zposteddate=seconds("2024-01-21")),
            _txn(102, CASH, 2, 30, "2024-02-10", -50, 0), _txn(103, CASH, 1, None, "2024-02-15", -500, 0), _txn(104, CASH, 3, None, "2024-02-15", 500, 0),
            _txn(105, CASH, 4, 30, "2024-03-01", -80, 0),
            _txn(106, TRADE, 3, 32, "2024-02-20", -400, ztype=3, zposition=50, zunits=10, zcostbasis=400),
            _txn(107, TRADE, 3, 32, "2024-06-01", 5, ztype=10, zposition=50, zcostbasis=0)],
        "txn_lines": [
            _line(200, 100, 12, 3000), _line(201, 101, 11, -100, user_tags=[20]), _line(202, 102, 11, -50), _line(203, 103, 13, -500, ztransfer="204"),
            _line(204, 104, 13, 500, ztransfer="203"), _line(205, 105, 11, -80), _line(206, 106, 14, -400), _line(207, 107, 15, 5)],
        "securities": [row(40, zname="Test Fund", zticker="TST", zcurrency="USD", zassetclass="Large Cap")],
        "positions": [row(50, zaccount=3, zsecurity=40)],
        "lots": [row(60, zposition=50, zlatestunits=10, zlatestcostbasis=400, zacquisitiondate=seconds("2024-02-20"))],
        "price_quotes": [row(70, zsecurity=40, zquotedate=seconds("2024-06-28"), zclosingprice=45), row(71, zsecurity=40, zquotedate=seconds("2024-12-31"), zclosingprice=50)],
        "fx_quotes": [row(80, zfromcurrency="EUR", ztocurrency="USD", zquotedate=seconds("2026-09-06"), zexchangerate="1.10")],
        "rate_payloads": [{"payload_id": 1, "provider": "csv", "request": "EUR-USD.csv", "from_ccy": "EUR", "to_ccy": "USD", "fetched_at": dt.datetime(2026, 9, 6),
                           "body": "date,rate,source\n2024-01-01,1.10,bank\n2024-02-01,1.08,bank\n"}],
    }


def ledger(spark, rows: dict[str, list[dict]] | None = None, **options) -> Ledger:
    """A ledger over such rows; missing columns are NULL."""
    tables = {}
    for name, schema in RAW_SCHEMAS.items():
        data = []
        for r in (rows or golden_rows()).get(name, []):
            data.append(tuple(Decimal(str(r[f.name])) if f.dataType.typeName() == "decimal" and r.get(f.name) is not None else r.get(f.name) for f in schema))
        tables[name] = spark.createDataFrame(data, schema).coalesce(1)
    return Ledger(spark, tables, **{"as_of": AS_OF, "rate_preferences": {"EUR/USD": "csv"}} | options)
