"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from orderhouse.llm import bpe, decontamination, jaccard, passages, quality
from orderhouse.llm.queries import read_corpus_table, get_vocabulary_path
from orderhouse.session import ScratchSpace, materialize


def keep_clean_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words and update ``n_chars``.

    A passage is kept only in the first document that contains it. Documents that lose all their
    words are dropped; documents that had no words are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduped_df = passages.remove_repeated_passages(packed_df, window=50)
    n_chars = expr("if(n_removed > 0, length(text), rest.n_chars)")
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly reworded."""
    leaks_df = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, adding ``token_ids`` and ``n_tokens``.

    ``text`` is replaced with the decoded tokens, so null text becomes an empty string.
    """
    tokenizer = bpe.ByteLevelBpe.from_ranks(
        get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    encoded_df = bpe.encode(docs, tokenizer, round_trip=True)
    new_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "text": col("decoded").cast("string"),
    }
    return encoded_df.withColumns(new_cols).drop("decoded")


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean_prose),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
