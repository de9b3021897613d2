"""Test the deduplication jobs against brute-force SQL in DuckDB."""

import duckdb
import pytest

from platesift.llm import jobs, jobs_sql
from tests.llm.support import sorted_rows

JOBS = [
    (jobs.near_duplicate_documents, jobs_sql.NEAR_DUPLICATE_DOCUMENTS),
    (jobs.near_duplicate_embeddings, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS),
    (jobs.documents_without_repeats, jobs_sql.DOCUMENTS_WITHOUT_REPEATS),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(spark, medium_tables, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{medium_tables}/{name}.parquet'")
    result_df = job(spark, medium_tables)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert sorted_rows(result_df) == sorted_rows(expected.fetchall())
