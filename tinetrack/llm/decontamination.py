"""Find and remove documents that contain an exact or fuzzy match of a benchmark item.

The benchmark is indexed in blocks of bounded size. Each index is broadcast in turn and matched
against the full text of every document. A single block requires no shuffle of the documents. With
multiple blocks, matches from the earlier ones are materialised and joined back on the row key.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.benchmark_index import BenchmarkIndex, MatchConfig
from tinetrack.llm.frames import row_key, with_struct_fields
from tinetrack.llm.ragged import to_list_array
from tinetrack.llm.words import iter_chunks
from tinetrack.scratch import materialise
from tinetrack.tasks import batch_udf

BLOCK_BYTES = 2 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, a sorted array of ``(item_id, distance)`` matches.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, whitespace and punctuation do
    not count as edits. Each row of ``docs`` is evaluated independently, including duplicate rows
    and ids. Null or empty texts and items never match. Benchmark rows are deduplicated, but
    identical items with different ids are all reported. An empty benchmark flags no documents.
    """
    packed_docs, leaks = _search_documents(docs, benchmark, config, block_bytes)
    result = F.struct((F.size(leaks) > 0).alias("contaminated"), leaks.alias("leaks"))
    return with_struct_fields(packed_docs, result, source="row")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` flags and return the rest unchanged."""
    packed_docs, leaks = _search_documents(docs, benchmark, config, block_bytes)
    return packed_docs.where(F.size(leaks) == 0).select("row.*")


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents packed into a ``row`` struct and a column expression for their leaks."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    *earlier_blocks, last_block = (items.where(block_id == i) for i in range(n_blocks))

    packed_docs = docs.select(F.struct("*").alias("row"), row_key())
    match_dfs = [
        materialise(
            packed_docs.select(
                "row_key", F.explode(_build_leaks_column(block, config)).alias("leak")
            ),
            "leaks",
        )
        for block in earlier_blocks
    ]
    leaks = _build_leaks_column(last_block, config)
    if match_dfs:
        by_row_key = reduce(lambda a, b: a.union(b), match_dfs).groupBy("row_key")
        packed_docs = packed_docs.join(
            by_row_key.agg(F.collect_set("leak").alias("earlier")), "row_key", "left"
        )
        leaks = F.concat(leaks, F.coalesce("earlier", F.array()))
    return packed_docs, F.sort_array(leaks)


def _build_leaks_column(block: DataFrame, config: MatchConfig) -> Column:
    items = block.toArrow().sort_by("text")
    index = BenchmarkIndex(items["text"].combine_chunks(), config)
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), index)
    )

    @batch_udf("array<struct<item_id: bigint, distance: bigint>>")
    def search_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _search_index(*broadcast_index.value, chunk)
                for chunk in iter_chunks(texts)
            ]
        )

    return search_block("row.text")


def _search_index(
    item_ids: pa.Array, index: BenchmarkIndex, texts: pa.Array
) -> pa.ListArray:
    matches = sorted(
        (text_idx, item_idx, distance)
        for (text_idx, item_idx), distance in index.search(texts).items()
    )
    text_idx, item_idx, distance = np.array(matches, np.int64).reshape(-1, 3).T
    leaks = pa.StructArray.from_arrays(
        [item_ids.take(item_idx), distance], ["item_id", "distance"]
    )
    return to_list_array(leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1)))
