"""Queries with a reference SQL statement return the same results as DuckDB."""

from collections import Counter

import duckdb
import pytest

from tillproof.llm import queries
from tillproof.sql_statements import get_job_sql


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.near_copies, queries.url_verdicts]
)
def test_query_matches_reference_sql(spark, test_data, query):
    data_dir = test_data / "sf0.01"
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    result = query(spark, str(data_dir))
    expected = connection.sql(get_job_sql(query))
    assert result.columns == expected.columns
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())
