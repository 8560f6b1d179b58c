"""Tests for the tokenization, join and connected component helpers used by corpus operators."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderhouse.llm import joins
from orderhouse.llm.components import find_connected_components
from orderhouse.llm.words import TokenizedTexts, hash_spans
from tests.llm.corpus import collect_sorted_tuples


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\x00\t\n\x0b\xa0", max_size=60), max_size=6))
def test_tokens_split_on_whitespace_and_hash_without_collisions(texts):
    tokens = TokenizedTexts.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    flat = [token for text_tokens in expected for token in text_tokens]
    assert tokens.counts.tolist() == list(map(len, expected))
    assert tokens.strings().to_pylist() == flat
    assert (
        len(set(zip(flat, tokens.hashes))) == len(set(flat)) == len(set(tokens.hashes))
    )


def test_normalization_lowercases_and_strips_unicode_punctuation():
    tokens = TokenizedTexts.normalized(
        pa.array(["“Über—ALL,” ¿qué?\xa0a$b $c 東京。x"]), inner=b"$"
    )
    assert tokens.strings().to_pylist() == [
        "über",
        "all",
        "qué",
        "a$b",
        "c",
        "東京",
        "x",
    ]


def test_span_hash_depends_on_token_order_not_position():
    hashes = TokenizedTexts.between_spaces(pa.array(["a b x a b a"])).hashes
    first_hash, repeated_hash, reversed_hash = hash_spans(
        hashes, np.array([0, 3, 4]), 2
    )
    assert first_hash == repeated_hash != reversed_hash


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_FILTER_ROWS", 1)
    left = spark.range(300).selectExpr("nullif(id, 7) AS key", "id AS value")
    right = spark.range(0, 400, 10).selectExpr("id AS key", "-id AS extra")
    assert collect_sorted_tuples(
        joins.sparse_join(left, right, ["key"], how)
    ) == collect_sorted_tuples(left.join(right, "key", how))


def test_salting_splits_hot_key_into_bounded_groups(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id % 100) AS key")
    group_sizes = (
        joins.salt_groups(df, ["key"], "id", lit(1), 200).groupBy("key", "part").count()
    )
    total_rows, max_size = group_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == 9000 and max_size < 260


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
    ]
    with joins.ScratchTables(spark) as scratch:
        components = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    assert dict(components) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 110), 200], 100
    )
