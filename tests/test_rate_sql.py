"""Rate readers agree with their reference SQL on the example tables."""

from __future__ import annotations

import pytest

from sparkledger.operators import rates as X
from sparkledger.plans import reports as R
from sparkledger.sources import rate_payloads as S

from compare import assert_same_rows, duck

CASES = [
    ("read_rate_csv", R.read_rate_csv, S.READ_RATE_CSV_SQL),
    ("book_rates", R.book_rates, X.BOOK_RATES_SQL),
    ("parse_daily_rates", R.parse_daily_rates, S.PARSE_DAILY_RATES_SQL),
    ("parse_chart_rates", R.parse_chart_rates, S.PARSE_CHART_RATES_SQL),
    ("required_rates", R.required_rates, X.REQUIRED_RATES_SQL),
    ("select_rate_series", R.select_rate_series, X.SELECT_RATE_SERIES_SQL),
    ("merge_rates", R.merge_rates, X.MERGE_RATES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    path = request.getfixturevalue(which)
    assert_same_rows(fn(spark, path), duck(path), sql)
