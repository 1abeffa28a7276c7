"""The band job against its reference SQL, on the sample tables and the odd-rows tables."""

import pytest

from pricebands.plans import queries, stream_queries
from pricebands.plans.oracle import needs_targets, reference_queries, reference_sql
from tests.compare import assert_same_bag, duckdb_rows


def _check(spark, data_dir, name):
    query = getattr(queries, name, None) or getattr(stream_queries, name)
    df = query(spark, data_dir)
    cols, expected = duckdb_rows(reference_sql(name), data_dir)
    assert df.columns == cols
    assert_same_bag([tuple(r) for r in df.collect()], expected, cols)


@pytest.mark.parametrize("name", reference_queries())
def test_query_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", [n for n in reference_queries() if not needs_targets(n)])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def test_band_report_fails_on_unparseable_kept_target(spark, odd):
    # The odd tables hold a kept target row whose bounds are empty text.
    with pytest.raises(ValueError, match="not whole numbers"):
        queries.price_band_report(spark, odd).collect()
