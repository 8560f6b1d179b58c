"""Tests that token ids match reference tokenizers and round-trip through decoding and storage."""

import base64
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderhouse.llm import bpe
from orderhouse.llm.queries import get_vocabulary_path
from orderhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_sorted_tuples,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  a\n\n test \n",
    "👩‍🔬 東京",
    "<|endoftext|>",
    "z" * 5000,
    "\x00",
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!-_1٣²é東😀stA",
    "  ",
    "'ll",
    " the",
    "́",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(codec="utf-8", max_codepoint=0x1FFFF)
)


@pytest.fixture(scope="module")
def by_ranks():
    path = get_vocabulary_path("byte_bpe_50k.tiktoken")
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.ByteLevelBpe.from_ranks(path), reference


@pytest.fixture(scope="module")
def by_json():
    reference = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    return (
        bpe.ByteLevelBpe.from_json(get_vocabulary_path("byte_bpe_50k.json")),
        reference,
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEXTS.map("".join), min_size=1, max_size=5))
def test_ids_and_offsets_match_reference_tokenizers(by_ranks, by_json, texts):
    ids = by_ranks[0].encode(pa.array(texts))
    assert ids.to_pylist() == [by_ranks[1].encode_ordinary(text) for text in texts]
    assert by_ranks[0].decode(ids).to_pylist() == [text.encode() for text in texts]

    ids, expected = by_json[0].encode(pa.array(texts)), list(
        map(by_json[1].encode, texts)
    )
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    starts, stops = (offsets.to_pylist() for offsets in by_json[0].offsets(ids))
    assert [list(zip(*pair)) for pair in zip(starts, stops)] == [
        encoding.offsets for encoding in expected
    ]


def test_edge_case_texts_round_trip(spark, by_ranks):
    tokenizer, reference = by_ranks
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(100_000, 1)]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = bpe.encode(create_documents_df(spark, rows), tokenizer, offsets=True)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), text or "", "extra")
        for doc_id, text in rows
    ]
    actual = collect_sorted_tuples(
        bpe.decode(encoded_df, tokenizer), "doc_id", "token_ids", "text", "`a.b`"
    )
    assert actual == sort_rows(expected)


def test_decode_joins_multi_token_characters_and_replaces_truncated_ones(
    spark, by_ranks
):
    tokenizer, reference = by_ranks
    first, *rest = reference.encode_ordinary("😀")
    rows = [(1, [first, *rest]), (2, [first]), (3, None), (4, [-1, None, 10**6])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "key int, token_ids array<int>"), tokenizer
    )
    assert collect_sorted_tuples(decoded_df, "key", "text") == [
        (1, "😀"),
        (2, "�"),
        (3, ""),
        (4, "�" * 3),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelBpe.from_json(get_vocabulary_path("word_bpe_49k.json"))


def test_token_files_round_trip_with_offsets_in_document_order(
    spark, by_json, tmp_path
):
    tokenizer, reference = by_json
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000, 1),
        *(generate_prose(seed, seed) for seed in range(60)),
    ]
    rows = [(None, "no id"), (-3, "a"), (-3, "a"), (-3, "b"), *enumerate(texts)]
    docs_df = create_documents_df(spark, rows[::-1])
    write_token_files(docs_df, tokenizer, str(tmp_path), end_id=2, shards=5)

    ids = [[*reference.encode(text or "").ids, 2] for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == sort_rows(
        expected
    )
    shard_tables = [
        orc.read_table(path) for path in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert (
        len(shard_tables) == 5
        and pa.concat_tables(shard_tables)["token_ids"].to_pylist() == ids
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, tokenizer, str(tmp_path), end_id=2)


def test_stripes_are_read_in_parallel_and_lookups_skip_rows(
    spark, settings, by_json, tmp_path
):
    docs_df = spark.range(0, 20_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_token_files(
        docs_df, by_json[0], str(tmp_path), 2, shards=1, stripe_bytes=1 << 17
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("tokens/*.orc"))
    assert orc_file.nstripes > 2 and orc_file.row_index_stride == 1000

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_token_files(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        n_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "200k",
        }
    )
    n_matched, n_scanned = count_matched_and_scanned_rows(5000)
    assert n_matched == 1 and n_scanned <= 1000
    # This id is absent but within the stored min/max range, so only the Bloom filter can prune it.
    assert count_matched_and_scanned_rows(5001) == (0, 0)
    partition_ids_df = (
        read_token_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() > 2
