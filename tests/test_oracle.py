"""Library jobs compared row for row with their expected-result DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from ledgerlake.jobs import catalog, checks, columns


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_ordered_results_keep_their_order(spark, sf001):
    years = [(r["Year"], r["Month"]) for r in checks.sort_asc(spark, sf001).select("Year", "Month").collect()]
    key = [(-1 if y is None else y, -1 if m is None else m) for y, m in years]
    assert key == sorted(key)
    ids = [r[0] for r in checks.sort_desc(spark, sf001).select("account_id").collect()]
    assert ids == sorted(ids, reverse=True)
