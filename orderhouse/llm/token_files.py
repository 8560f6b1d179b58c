"""Store token ids as ORC files in document order, for training jobs to read in parallel or by id.

``<path>/tokens`` contains one file per ``doc_id`` range. ORC stores token ids and list lengths as
run-length encoded integer streams, in stripes that tasks read independently. A row index and a
Bloom filter on ``doc_id`` let lookups skip files, stripes and row groups.
``<path>/shards`` records each file's global token offset. It is written last, so a dataset without
it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from orderhouse.llm.batches import to_list_array, map_partitions, sanitize_text
from orderhouse.llm.bpe import BATCH_BYTES, ByteLevelBpe

_TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"
# The shard table is broadcast; this limit keeps it to a few megabytes.
_MAX_SHARDS = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write to ``path`` sorted by document id.

    Writes at most ``shards`` token files, defaulting to the session's number of shuffle
    partitions. The row index has one entry per ``row_index_stride`` documents.

    Null or empty texts are stored as just ``end_id``, and texts are never truncated. Null ids sort
    first; rows with duplicate ids are all stored, ordered by text. Other columns are dropped, and
    empty input writes an empty dataset. Fails if ``path`` already contains a token dataset.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    shards = min(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARDS
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokens_written = 0
        for batch in batches:
            token_ids = broadcast_tokenizer.value.encode(batch["text"])
            offsets = token_ids.offsets.to_numpy().astype(np.int64)
            terminated_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            metadata_cols = [
                batch["doc_id"],
                batch["shard"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
            ]
            yield [*metadata_cols, to_list_array(offsets, terminated_ids)]
            tokens_written += len(terminated_ids)

    sorted_docs = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = map_partitions(sorted_docs, encode_shard, _TOKEN_SCHEMA, BATCH_BYTES)
    encoded.write.options(**orc_options).orc(f"{path}/tokens")

    shard_sizes = (
        _read_stored_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``token_ids``.

    Requires no shuffle, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shard_offsets = spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards")
    return (
        _read_stored_tokens(spark, path)
        .join(broadcast(shard_offsets), "shard")
        .selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
        )
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
