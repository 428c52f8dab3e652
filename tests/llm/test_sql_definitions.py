import pytest

from staylens.llm import queries
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query", [queries.embedding_neighbours, queries.benchmark_overlap]
)
def test_query_matches_sql_definition(spark, data, query):
    result_df = query(spark, data)
    expected = connect_duckdb(data).sql(queries.sql_definition(query.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
