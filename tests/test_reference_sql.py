"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from compare import diff
from shopflow.plans import batch, reference_sql

# Dimension values are JSON numbers rendered as text; the engines print 33.0 as "33" and
# "33.0" respectively, both the same number, so that job is compared numerically below.
TEXT_OF_NUMBERS = {"dim_tables_build", "dim_cell_history"}
QUERIES = sorted((n, q) for n, q in reference_sql.all_queries().items() if n not in TEXT_OF_NUMBERS)


@pytest.mark.parametrize("name,sql", QUERIES, ids=[n for n, _ in QUERIES])
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name, sql):
    assert diff(getattr(batch, name)(spark, odd_dir), sql, odd_dir) is None


@pytest.mark.parametrize("name", ["dwd_log_split", "dwm_user_jump_detail", "dwm_order_wide",
                                  "dwd_db_route", "late_log_rows"])
def test_job_matches_reference_on_smallest_tables(spark, small_dir, name):
    sql = reference_sql.all_queries()[name]
    assert diff(getattr(batch, name)(spark, small_dir), sql, small_dir) is None


def _numeric_text(row):
    import decimal
    out = []
    for v in row:
        try:
            out.append(decimal.Decimal(v).normalize() if isinstance(v, str) else v)
        except decimal.InvalidOperation:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name", sorted(TEXT_OF_NUMBERS))
def test_dimension_cells_match_reference_numerically(spark, odd_dir, name):
    import collections
    from compare import duckdb_rows, spark_rows
    _, expected = duckdb_rows(reference_sql.all_queries()[name], odd_dir)
    got = spark_rows(getattr(batch, name)(spark, odd_dir))
    norm = lambda c: collections.Counter({_numeric_text(k): v for k, v in c.items()})
    assert norm(got) == norm(expected)


def test_late_rows_with_many_chunks_match_reference(spark, odd_dir):
    df = batch.late_log_rows(spark, odd_dir, rows_per_chunk=300)
    assert diff(df, reference_sql.LATE_LOG_ROWS, odd_dir) is None
