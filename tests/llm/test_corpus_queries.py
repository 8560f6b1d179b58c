"""End-to-end tests for the corpus queries and pipeline on directories of input tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderhouse.llm import queries, sql
from tests.llm.corpus import sort_rows, generate_prose, collect_sorted_tuples, words

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["similar_documents", "repeated_passages"],
)
def test_exact_queries_match_reference_sql_without_broadcast_joins(
    spark, settings, sample_dir, query, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert collect_sorted_tuples(query(spark, sample_dir)) == sort_rows(
        connection.sql(statement).fetchall()
    )


def test_token_digests_match_tokenizer_library(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path("byte_bpe_50k.json"))
    expected_encoded = []
    expected_stored = []
    offset = 0
    for doc in docs:
        ids = tokenizer.encode(doc["text"]).ids
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        expected_encoded.append((doc["doc_id"], len(ids), *digests, len(doc["text"])))
        expected_stored.append(
            (doc["doc_id"], offset, len(ids) + 1, crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == sort_rows(expected_encoded)
    assert collect_sorted_tuples(
        queries.stored_token_ids(spark, sample_dir)
    ) == sort_rows(expected_stored)


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    jobs = [
        function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if name[0] != "_"
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    ]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, str(tmp_path)).collect(),
            [corpus_pipeline.run, *jobs],
        )
    assert list(results) == [[]] * 11


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_prose(60, 1000)
    item = generate_prose(30, 1001)
    texts = {doc_id: generate_prose(150, doc_id) for doc_id in range(60)}
    texts[1] += f"\n{passage}"
    expected = texts | {60: f"{generate_prose(90, 60)} "}
    texts |= {
        60: f"{generate_prose(90, 60)} {passage}",
        61: passage,
        62: texts[2],
        63: f"{texts[3]} More.",
    }
    texts |= {64: f"{generate_prose(90, 64)} {item}", 65: None, 66: ""}
    # Add synthetic low-quality documents.
    texts |= {
        doc_id: "!!$ ".join(words(90, doc_id)).upper() for doc_id in range(70, 80)
    }
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "n_chars": len(text or ""),
            "n_removed": "own",
        }
        for doc_id, text in [*texts.items(), (5, texts[5])]
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(
        expected.items()
    )
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path("byte_bpe_50k.json"))
    for row in result:
        assert (row.n_chars, row.n_removed) == (len(row.text), "own")
        assert row.token_ids == tokenizer.encode(row.text).ids and row.n_tokens == len(
            row.token_ids
        )
