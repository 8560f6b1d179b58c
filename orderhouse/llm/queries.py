"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from orderhouse.llm import (
    bpe,
    decontamination,
    embeddings,
    html_text,
    jaccard,
    licenses,
    passages,
    quality,
    token_files,
    toxicity,
)
from orderhouse.llm.batches import add_columns, sizes_to_offsets
from orderhouse.session import new_scratch_path

_END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of an item to be reworded."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model fitted on the corpus."""
    docs = _read_texts(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs)).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and their decoded bytes."""
    tokenizer = bpe.ByteLevelBpe.from_ranks(
        get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return bpe.encode(
        _read_texts(spark, data_dir), tokenizer, offsets=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(token_stops, -1), 0)) AS n_chars_covered",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, group and keep flag at cosine similarity >= 0.95."""
    return embeddings.find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = expr("crc32(binary(string(doc_id))) % 5 = 0")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.fit_toxicity_model(toxicity.get_labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.find_jaccard_groups(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, read them back, and return each document's offset and checksum."""
    tokenizer = bpe.ByteLevelBpe.from_json(get_vocabulary_path("byte_bpe_50k.json"))
    path = new_scratch_path(spark)
    token_files.write_token_files(
        _read_texts(spark, data_dir), tokenizer, path, _END_OF_DOCUMENT_ID
    )
    stored_tokens = token_files.read_token_files(spark, path)
    return add_columns(
        stored_tokens,
        [col("token_ids")],
        _compute_checksums,
        "ids_crc32 long",
        ["token_ids"],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a text digest."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]+", " ")
    )
    return passages.remove_repeated_passages(
        _read_texts(spark, data_dir), window=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _compute_checksums(lists: pa.ListArray) -> list:
    token_ids = lists.flatten().to_numpy().astype("<u4")
    offsets = sizes_to_offsets(lists.value_lengths().to_numpy())
    return [[zlib.crc32(token_ids[start:stop]) for start, stop in pairwise(offsets)]]
