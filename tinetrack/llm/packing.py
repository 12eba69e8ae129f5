"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass tokenizes each partition without a shuffle and counts its tokens. Prefix sums over
those totals give each partition's offset in the global token stream, which the second pass splits
into sequences. Only the few sequences that cross a document block boundary are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tinetrack.llm.ragged import to_binary_array, to_list_array, lengths_to_bounds
from tinetrack.llm.tokens import broadcast_encoder
from tinetrack.scratch import materialise
from tinetrack.tasks import Batches, map_batches

ID_BYTES = 4

_BLOCK_SCHEMA = (
    "part int, part_offset bigint, n_tokens bigint,"
    " doc_ids array<bigint>, doc_tokens array<bigint>, ids binary"
)
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_FRAGMENT_SCHEMA = (
    "sequence_id bigint, offset bigint, n_tokens bigint, input_ids binary,"
    f" pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary_path: str,
    eos_id: int,
    seq_length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence, with a zero-based ``sequence_id``.

    * ``input_ids``: ``seq_length`` little-endian uint32 ids. Only the last sequence is padded.
    * ``n_tokens``: the number of non-padding tokens.
    * ``pieces``: a boundary record for each document segment, in order: ``doc_id``, its
      ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.

    Documents are packed in input order, so sort or shuffle ``docs`` first to control it. Every row
    is packed, including duplicates and rows with a null id. Each document ends with ``eos_id``,
    which is the only token for null or empty text. Long documents span as many sequences as
    needed. Empty input produces no sequences.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, vocabulary_path, eos_id)
    blocks = materialise(_encode_blocks(docs, encoder), "token-blocks")
    partition_starts = spark.sparkContext.broadcast(_compute_partition_offsets(blocks))

    sorted_fragments = F.array_sort(
        F.collect_list(F.struct("offset", "input_ids", "pieces"))
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * seq_length)
    concatenated_ids = F.aggregate(
        "fragments.input_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    merged_sequences = (
        _build_fragments(blocks, partition_starts, seq_length, complete=False)
        .groupBy("sequence_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_fragments.alias("fragments"))
        .select(
            "sequence_id",
            "n_tokens",
            F.substring(
                F.concat(concatenated_ids, padding), 1, ID_BYTES * seq_length
            ).alias("input_ids"),
            F.flatten("fragments.pieces").alias("pieces"),
        )
    )
    complete_sequences = _build_fragments(
        blocks, partition_starts, seq_length, complete=True
    ).drop("offset")
    return complete_sequences.unionByName(merged_sequences)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document segment, with its ``sequence_id`` and token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    ids = F.substring(
        "input_ids", ID_BYTES * F.col("offset") + 1, ID_BYTES * F.col("length")
    )
    return pieces.select("sequence_id", *_PIECE_FIELDS, ids.alias("ids"))


def _encode_blocks(docs: DataFrame, encoder: Broadcast) -> DataFrame:
    """Tokenize into one row per encoder block of whole documents, about a dozen sequences long."""

    def encode_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        part_offset = 0
        for batch in batches:
            for rows, ids, bounds in encoder.value.encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "part": np.array([partition_id], np.int32),
                        "part_offset": [part_offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_list_array(
                            batch["doc_id"][rows], [0, len(bounds) - 1]
                        ),
                        "doc_tokens": [np.diff(bounds)],
                        "ids": [ids.astype(np.min_scalar_type(ids.max())).tobytes()],
                    }
                )
                part_offset += len(ids)

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        encode_partition,
        _BLOCK_SCHEMA,
    )


def _compute_partition_offsets(blocks: DataFrame) -> dict[int, int]:
    """Return each partition's global token offset. Collects one row per partition to the driver."""
    totals = sorted(blocks.groupBy("part").sum("n_tokens").collect())
    starts = lengths_to_bounds([total for _, total in totals]).tolist()
    return {partition_id: start for (partition_id, _), start in zip(totals, starts)}


def _build_fragments(
    blocks: DataFrame, partition_starts: Broadcast, seq_length: int, complete: bool
) -> DataFrame:
    """Return each block's full sequences if ``complete`` is true, otherwise its partial ones."""

    def split_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for partition_id, part_offset, n_tokens, doc_ids, doc_lengths, ids in zip(
                *batch.columns
            ):
                start = (
                    partition_starts.value[partition_id.as_py()] + part_offset.as_py()
                )
                id_buffer = ids.as_buffer()
                token_ids = np.frombuffer(
                    id_buffer, f"u{id_buffer.size // n_tokens.as_py()}"
                ).astype("<u4")
                fragments = _split_block(
                    start,
                    doc_ids.values,
                    doc_lengths.values.to_numpy(),
                    token_ids,
                    seq_length,
                )
                yield fragments.filter(
                    (fragments["n_tokens"].to_numpy() == seq_length) == complete
                )

    return map_batches(blocks, split_blocks, _FRAGMENT_SCHEMA)


def _split_block(
    start: int,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    token_ids: np.ndarray,
    seq_length: int,
) -> pa.RecordBatch:
    """Split a block that begins at global offset ``start`` at each multiple of ``seq_length``."""
    doc_bounds = start + lengths_to_bounds(doc_lengths)
    end = doc_bounds[-1]
    fragment_bounds = np.clip(
        np.arange(start - start % seq_length, end + seq_length, seq_length), start, end
    )
    piece_bounds = np.union1d(doc_bounds, fragment_bounds)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, piece_starts, side="right") - 1
    fields = [
        doc_ids.take(doc_indices),
        piece_starts - doc_bounds[doc_indices],
        np.diff(piece_bounds),
        doc_lengths[doc_indices],
        piece_starts % seq_length,
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    return pa.record_batch(
        {
            "sequence_id": fragment_bounds[:-1] // seq_length,
            "offset": fragment_bounds[:-1] % seq_length,
            "n_tokens": np.diff(fragment_bounds),
            "input_ids": to_binary_array(token_ids, fragment_bounds - start),
            "pieces": to_list_array(
                pieces, np.searchsorted(piece_bounds, fragment_bounds)
            ),
        }
    )
