"""Compare corpus query results with DuckDB for the columns that can be expressed in SQL."""

import pytest

from tallywick.llm import queries, queries_sql
from tests.helpers import assert_rows_equal
from tests.llm.corpus import query_corpus_tables

SQL_BY_QUERY = {
    queries.quality_rule_verdicts: queries_sql.BASE_SIGNALS_SQL,
    queries.url_verdicts: queries_sql.MATCHED_URL_RULES_SQL,
    queries.deduplicated_lines: queries_sql.EXACT_DUPLICATE_LINES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    columns, expected_rows = query_corpus_tables(sample_dir, SQL_BY_QUERY[query])
    assert_rows_equal(query(spark, sample_dir).select(columns), expected_rows)
