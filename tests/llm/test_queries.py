"""Tests that the built-in corpus queries match their reference SQL and handle empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketline.llm import queries
from tests.support import assert_rows, sample_dir

TABLES = ("documents", "embeddings", "labels", "pages")
SQL_BY_QUERY = {
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.exact_copies: queries.EXACT_COPIES_SQL,
    queries.near_copy_components: queries.NEAR_COPY_COMPONENTS_SQL,
}
WITHOUT_SQL = (
    queries.source_mix,
    queries.repeated_passages,
    queries.quality_scores,
    queries.repeated_line_chunks,
    queries.packed_pieces,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, query):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    actual = query(spark, data_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *WITHOUT_SQL])
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
