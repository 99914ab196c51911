"""Conversion into the base currency and spending agree with their reference SQL."""

from __future__ import annotations

import pytest

from sparkledger.operators import rates as X
from sparkledger.plans import reports as R

from compare import assert_same_rows, duck

CASES = [
    ("splits_in_base", R.splits_in_base, X.SPLITS_IN_BASE_SQL),
    ("transaction_rates", R.transaction_rates, X.TRANSACTION_RATES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    path = request.getfixturevalue(which)
    assert_same_rows(fn(spark, path), duck(path), sql)
