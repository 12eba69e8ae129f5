"""Store a tokenized corpus in Parquet, with random access to documents and token ranges.

``<path>/tokens`` has one row per document, with its token ids in an array column. Files and rows
are sorted by ``doc_id``, so row group statistics and page indexes prune a read to a few pages.
``<path>/shards`` has one row per file with the global offset of its first token. It is written
last, so a store without it is incomplete.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tinetrack.llm.frames import text_or_empty
from tinetrack.llm.ragged import to_list_array
from tinetrack.llm.tokens import broadcast_encoder
from tinetrack.tasks import Batches, map_batches

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint, longest bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings.

    Dictionary encoding suits natural text; delta encoding suits ids close to their neighbours.
    A page is the smallest unit a selective read decodes; a row group is the most a task buffers.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary by orders of magnitude, so check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "compression": self.compression,
        }


class TokenStore:
    """Reader for the store at ``path``. The ``start`` column is a global token offset."""

    def __init__(self, spark: SparkSession, path: str):
        self._tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``doc_id`` filters prune pages."""
        start = F.col("shard_start") + F.col("shard_offset")
        # Broadcast the shard index: it has only one row per file, regardless of file size.
        joined_docs = self._tokens.join(F.broadcast(self._shards), "shard")
        return joined_docs.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def metadata(self) -> DataFrame:
        """Return :meth:`documents` without ``ids``, so that column's pages are not read."""
        return self.documents().drop("ids")

    def span(self, start: int, end: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the global token range ``[start, end)``."""
        shard_start = F.col("shard_start")
        shards = self._shards.where(
            (shard_start < end) & (shard_start + F.col("shard_tokens") > start)
        )
        offset_bounds = F.min(start - shard_start - F.col("longest")), F.max(
            end - shard_start
        )
        min_shard, max_shard, min_offset, max_offset = shards.agg(
            F.min("shard"), F.max("shard"), *offset_bounds
        ).first()
        candidate_docs = self._tokens.where(
            F.col("shard").between(min_shard, max_shard)
            & F.col("shard_offset").between(min_offset, max_offset)
        )
        doc_start = shard_start + F.col("shard_offset")
        slice_start = F.greatest(doc_start, F.lit(start))
        slice_end = F.least(doc_start + F.col("n_tokens"), F.lit(end))
        ids = F.slice(
            "ids",
            (slice_start - doc_start + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        overlapping_docs = candidate_docs.join(F.broadcast(shards), "shard").where(
            slice_start < slice_end
        )
        return overlapping_docs.select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize every row of ``docs`` into a new store at ``path``. Fails if one already exists.

    Each document is stored as one row regardless of length and ends with ``eos_id``, which is the
    only token for null or empty text. Null document ids sort first. Rows with the same id are all
    stored, ordered by text hash. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary_path, eos_id)

    def encode_partition(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in batches:
            for rows, ids, bounds in encoder.value.encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shard": np.full(len(bounds) - 1, shard, np.int32),
                        "shard_offset": shard_offset + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_list_array(ids, bounds),
                    }
                )
                shard_offset += len(ids)

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64(text_or_empty()).alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded_docs = map_batches(sorted_docs, encode_partition, _TOKENS_SCHEMA)
    encoded_docs.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    stored_docs = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    shards = stored_docs.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")
    return TokenStore(spark, path)
