"""Tests for the corpus jobs and pipeline. The injected toxic text and leaks are synthetic."""

import zlib
from random import Random

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from rotorwatch.llm import jobs
from rotorwatch.llm.corpus import TABLE_SCHEMAS, stored
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_table, table, collect_sorted_tuples

TOXIC = range(0, 120, 4)
COPY = 200
NEAR_COPY = 201
LEAK = 202


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents plus at least one for each stage to remove."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: generate_text(rng, rng.randint(40, 120)) for n in range(120)}
    texts |= {n: f"{texts[n]} you stupid idiot" for n in TOXIC}
    benchmark_item = generate_text(rng, 20)
    texts |= {COPY: texts[1].capitalize(), NEAR_COPY: f"{texts[2]}\n", 203: None}
    texts[LEAK] = (
        f"{generate_text(rng, 30)} {benchmark_item.replace(' ', ' extra ', 2)}"
    )
    tables = {
        "documents": [
            (n, text, "en", "web", len(text or "")) for n, text in texts.items()
        ],
        "labels": [(n, 1, int(n in TOXIC)) for n in range(90)],
        "benchmark": [(0, benchmark_item)],
    }
    for name, rows in tables.items():
        table(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def run_reference_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def test_exact_copies_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_query(corpus_dir, jobs.EXACT_COPIES_SQL)
    assert_same_table(jobs.exact_copies(spark, corpus_dir).toArrow(), expected)


def test_language_model_baseline_matches_reference_sql(spark, corpus_dir, uncut):
    scores = jobs.language_model_scores(spark, corpus_dir).drop("score").toArrow()
    assert_same_table(
        scores, run_reference_query(corpus_dir, jobs.UNIGRAM_BASELINE_SQL)
    )


def test_each_pipeline_stage_removes_expected_documents(
    spark, corpus_dir, tmp_path, uncut
):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    remaining_rows, removed_ids = (
        collect_sorted_tuples(spark.read.parquet(f"{corpus_dir}/documents.parquet")),
        [],
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        input_rows, remaining_rows = remaining_rows, collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / name))
        )
        assert set(remaining_rows) <= set(input_rows)
        removed_ids.append([row[0] for row in input_rows if row not in remaining_rows])
    assert removed_ids == [list(TOXIC), [1], [NEAR_COPY], [LEAK]]
    assert collect_sorted_tuples(packed_df, "doc_id") == [
        row[:1] for row in remaining_rows
    ]


@pytest.mark.parametrize("rows, texts_left", [([], 0), (make_edge_case_rows(), 8)])
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus_dir, uncut, rows, texts_left
):
    docs_df = input_df = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
    assert docs_df.columns == input_df.columns and docs_df.count() == texts_left
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert packed_df.filter("piece = 0").count() == texts_left
