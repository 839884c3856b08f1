"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hazecast.errors import ConfigurationError
from hazecast.llm.batches import (
    runs_to_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from hazecast.llm.columns import restore_columns, stash_columns, text_column
from hazecast.llm.packing_plan import PackingPattern, plan_sequences
from hazecast.llm.tokens import SLICE_BYTES, broadcast_encoder
from hazecast.operators.frames import aggregate, records_to_df
from hazecast.operators.numbering import with_group_row_index
from hazecast.storage.scratch import materialize

CAPACITY = 4096

# Pieces of each length are ranked across this many partitions, so a common length does not overload a single task.
_LENGTH_PARTITIONS = 1024
_SORT_COLUMNS = ("doc_id", "piece", "address")

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``. Every
    row is treated as a document, including duplicates and rows with a null id. Other columns are dropped.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            token_ids, doc_offsets = encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": runs_to_binary_array(token_ids, piece_offsets),
                }
            )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_column(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Only the length histogram is collected to the driver. For each length, the resulting plan maps rank ranges to
    slots in runs of sequences that share a pattern. Its size is bounded by the capacity, so it is broadcast. Each
    piece is assigned a slot by its rank among pieces of the same length, ordered by a hash of ``doc_id`` and
    ``piece`` and then by those columns. Only a narrow projection is ranked; payload columns such as the token ids are
    joined back without sorting. Duplicate rows each get their own slot, empty input returns no rows, and existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    staged = stash_columns(
        pieces,
        doc_id=col("doc_id"),
        piece=col("piece"),
        length=col("length").cast("long"),
    )
    staged = materialize(
        staged.selectExpr("*", "monotonically_increasing_id() AS address"), "pieces"
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in aggregate(
        staged, [f"IF(length BETWEEN 1 AND {capacity}, length, 0)"], "count(*)"
    ).collect():
        counts[length] = count
    if counts[0]:
        raise ConfigurationError(
            f"{counts[0]} pieces have no length from 1 to {capacity}"
        )
    slots = records_to_df(
        pieces.sparkSession, list(_iter_slots(plan_sequences(counts))), _SLOT_SCHEMA
    )
    partition_sql = f"pmod(xxhash64(doc_id, piece), {_LENGTH_PARTITIONS})"
    assignments = (
        with_group_row_index(
            staged.select("length", *_SORT_COLUMNS),
            ["length"],
            _SORT_COLUMNS,
            partition_sql,
        )
        .join(broadcast(slots), "length")
        .where("row_idx >= first_rank AND row_idx < end_rank")
        .selectExpr(
            "address",
            "first_sequence + (row_idx - first_rank) div copies AS sequence_id",
            "first_offset + (row_idx - first_rank) % copies * length AS offset",
        )
    )
    return restore_columns(
        staged.join(assignments.hint("shuffle_hash"), "address"),
        pieces,
        "sequence_id",
        "offset",
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    next_rank, first_sequence = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + copies * num_sequences,
                "copies": copies,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            next_rank[length] += copies * num_sequences
            offset += copies * length
        first_sequence += num_sequences


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts",
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
