"""End-to-end job tests: parity with the reference SQL, and null handling in every nullable column."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelftalk.llm import jobs
from shelftalk.plans.sql import get_job_sql
from tests.llm.corpus import to_sorted_tuples

TABLES = ["documents", "embeddings", "labels", "benchmark", "pages"]
JOBS_WITH_SQL = [
    jobs.nearest_by_inner_product,
    jobs.passage_dedup,
    jobs.benchmark_overlap,
    jobs.hard_negative_triples,
    jobs.filter_interactions,
]
ROW_PRESERVING_JOBS = [
    (jobs.sentencepiece_round_trip, "documents"),
    (jobs.document_languages, "documents"),
    (jobs.page_main_text, "pages"),
    (jobs.packed_pieces, "documents"),
    (jobs.simhash_groups, "documents"),
    (jobs.document_shards, "documents"),
    (jobs.toxicity_scores, "documents"),
    (jobs.embedding_duplicates, "embeddings"),
]


@pytest.fixture(scope="module")
def with_nulls(data_root, tmp_path_factory):
    """Directory of sample tables with about 10% of the values in each non-key column set to null."""
    output_dir = tmp_path_factory.mktemp("nulls")
    rng = np.random.default_rng(0)
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        key, *value_columns = table.columns
        masked = (
            column.take(pa.array(np.arange(len(key)), mask=rng.random(len(key)) < 0.1))
            for column in value_columns
        )
        pq.write_table(
            pa.table([key, *masked], table.column_names), output_dir / f"{name}.parquet"
        )
    return output_dir


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_root, with_nulls, job):
    for input_dir in (data_root / "sf0.01", with_nulls):
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(
                    str(input_dir / f"{table}.parquet")
                ).create_view(table)
            expected = connection.sql(get_job_sql(job))
            expected_columns, expected_rows = expected.columns, expected.fetchall()
        actual = job(spark, str(input_dir))
        assert actual.columns == expected_columns
        assert expected_rows and to_sorted_tuples(actual.collect()) == to_sorted_tuples(
            expected_rows
        )


@pytest.mark.parametrize(("job", "table"), ROW_PRESERVING_JOBS)
def test_rows_with_nulls_are_preserved(spark, with_nulls, job, table):
    keys = pq.read_table(with_nulls / f"{table}.parquet").column(0).to_pylist()
    assert {row[0] for row in job(spark, str(with_nulls)).collect()} == set(keys)


def test_pipeline_retains_most_documents_despite_nulls(spark, with_nulls):
    ids_with_text = {
        row["doc_id"]
        for row in pq.read_table(with_nulls / "documents.parquet").to_pylist()
        if row["text"]
    }
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(with_nulls)).collect()
    }
    assert packed_ids <= ids_with_text and len(packed_ids) > 0.7 * len(ids_with_text)
