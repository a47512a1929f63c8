"""End-to-end tests for the queries and the pipeline: SQL parity, edge cases and empty input."""

import inspect
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from termlens.llm import queries, queries_sql
from termlens.llm.staging import store
from termlens.sources.local import local_table
from tests.brute_force import table as read_table
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    replace_random_words,
    edge_case_documents,
    random_text,
    make_documents_df,
)

STATEMENTS = {
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.near_dedup: queries_sql.NEAR_DEDUP_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
}
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def write_tables(spark, data_dir, documents, labels) -> str:
    docs_df = make_documents_df(spark, documents).selectExpr(
        "*", "'en' AS lang", "length(text) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    local_table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, sample_tables, query):
    assert_matches_sql(query(spark, sample_tables), STATEMENTS[query], sample_tables)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path, [], [])).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_every_document_in_dirty_tables(
    spark, dirty_sample_tables, query
):
    expected = {row.doc_id for row in read_table(dirty_sample_tables, "documents")}
    assert {
        row.doc_id for row in query(spark, dirty_sample_tables).collect()
    } == expected


def test_suffix_array_dedup_measures_passages_in_bytes_not_words(spark, tmp_path):
    # Two synthetic passages of 80 words and 399 characters. The accent makes one of them 400 bytes.
    short = " ".join(f"a{n:03}" for n in range(80))
    long = " ".join(f"b{n:03}" for n in range(80)).replace("b", "é", 1)
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]({long})", None]
    result_df = queries.suffix_array_dedup(
        spark, write_tables(spark, tmp_path, enumerate(texts), [])
    )

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 401, 0, 0, digest(texts[0])),
        (1, 401, 0, 0, digest(texts[1])),
        (2, 402, 400, 1, digest("<>")),
        (3, 804, 800, 2, digest("[]()")),
        (4, 0, 0, 0, digest("")),
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text(200, "original")
    passage = random_text(60, "passage")
    unique_text = random_text(80, "fresh")
    duplicate_docs = [
        (100, original),
        (101, original),
        (102, replace_random_words(original, 2, 0)),
        (103, f"{random_text(80, 'host')} {passage}"),
        (104, f"{passage} {unique_text}"),
    ]
    # Vary the lengths so that the symbols predict the label and the word count does not.
    labelled_docs = [
        (n, random_text(20 + n % 10 * 10, n).replace(" ", " ## " if n < 210 else " "))
        for n in range(200, 230)
    ]
    labels = [(n, int(n >= 210)) for n in range(202, 230)]
    data_dir = write_tables(
        spark, tmp_path, edge_case_documents() + duplicate_docs + labelled_docs, labels
    )

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        input_ids, output_ids = (
            Counter(row.doc_id for row in df.collect()) for df in (input_df, docs_df)
        )
        assert output_ids <= input_ids
        dropped_ids[name] = input_ids - output_ids
    assert dropped_ids == {
        "quality_rules": Counter([None, None, -1, 0, 1, 2, 3, 7, 8, *range(200, 210)]),
        "exact_dedup": Counter([4, 100]),
        "near_dedup": Counter([None, 2**63 - 1, 102]),
        "substring_dedup": Counter(),
    }
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert (
        texts[104] == (unique_text, len(unique_text))
        and texts[103][0] == duplicate_docs[3][1]
    )
    first_chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).where(
        "start = 0"
    )
    assert Counter(chunk.doc_id for chunk in first_chunks_df.collect()) == output_ids
