"""Exact substring deduplication: remove every byte covered by a long substring that also starts earlier in the corpus.

A column-wise Burrows-Wheeler transform (BWT) of the whole corpus would be rewritten once per column. However, only
suffixes that share a full window need to be compared, and those share an anchor. Texts are therefore split into
anchored segments, segments with a repeated anchor are partitioned by anchor, and each task sorts the suffixes of its
own segments by treating them as the documents of column-wise BWTs.

Skewed anchors are salted into groups of bounded size. The first occurrence of each window in such a group is
re-segmented with wider anchors and compared across groups in the next pass. The widest anchor is the window itself, and
each group keeps only one copy of it, so the loop terminates no matter how often a text is duplicated.
"""

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hazecast.errors import ConfigurationError
from hazecast.llm.anchors import Segments, segment_by_anchors
from hazecast.llm.batches import (
    lengths_to_offsets,
    materialize_bucketed,
    flatten_string_bytes,
    find_run_offsets,
    split_batches_by_bytes,
    cluster_by_key,
    rebatch_by_key,
)
from hazecast.llm.collection_bwt import Collection, build_transforms
from hazecast.llm.columns import restore_columns, stash_columns, drop_stashed_column
from hazecast.operators.frames import aggregate, union_all
from hazecast.operators.joins import salted_join
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize, shared_folder

REPEAT_BYTES = 100
GROUP_SEGMENTS = 1024
BLOCK_BYTES = 16 << 20

# Anchor widths as fractions of the window length: for the initial passes, and for the filter applied before the BWT.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.75)
_ENTRY_SHARE = 0.9

# Batch sizes: bytes of text segmented at a time, segments per BWT file, and distinct segments per BWT.
_SLICE_BYTES = 2 << 20
_BATCH_SEGMENTS = 30_000
_COLLECTION_SEGMENTS = 2048

# A document's address is its partition ID shifted left by this many bits, plus its byte offset within the partition.
_TASK_SHIFT = 40

_SEGMENT_SCHEMA = "anchor long, weight long, doc_id long, tie long, address long, start long, text binary"
_SPANS_TYPE = "array<struct<start: long, length: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    key: str = "doc_id",
    text: str = "text",
    as_bytes: bool = False,
    group_segments: int = GROUP_SEGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every byte covered by a substring of ``length`` bytes that also starts earlier.

    "Earlier" means in a row with a smaller key, or at a lower offset in the same row. Occurrences may overlap, never
    span rows, and are matched against the original input. Adds ``n_bytes`` (original UTF-8 size), ``n_removed`` and the
    maximal removed ``spans``. A span may split a multi-byte character: with ``as_bytes`` the output is binary and holds
    exactly the remaining bytes; otherwise the partial character is dropped as well.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null keys sort last. Ties on the key
    are broken by a hash of the text, and among duplicate rows one keeps its text. Empty input returns no rows. Other
    columns are preserved unless they collide with an output column. Texts of any length are read in full and never
    shuffled: they are materialized once in blocks, and only segments and ranges are shuffled.
    """
    if length < 1 or group_segments < 2:
        raise ConfigurationError(
            "a repeat needs at least one byte, and a group at least two segments"
        )
    spark = docs.sparkSession
    text_bytes = coalesce(col(text).cast("string").cast("binary"), lit(b""))
    prepared_df = stash_columns(
        docs, doc_id=col(key).cast("long"), tie=xxhash64(text_bytes), text=text_bytes
    )
    blocks_df = _materialize_blocks(
        drop_stashed_column(prepared_df, docs, "text"), block_bytes
    )
    anchor_widths = chain(
        (max(1, int(ratio * length)) for ratio in _ANCHOR_WIDTH_RATIOS), repeat(length)
    )

    candidates_df = _find_candidate_segments(blocks_df, length, next(anchor_widths))
    range_dfs = []
    while True:
        salted_key = f"xxhash64(anchor, pmod(xxhash64(address, start, {len(range_dfs)}), ceil(weight / {group_segments})))"
        clustered_df = cluster_by_key(
            candidates_df.selectExpr(f"{salted_key} AS anchor", "* EXCEPT (anchor)"),
            "anchor",
        )
        detector = _make_duplicate_detector(
            length, next(anchor_widths), group_segments, shared_folder(spark)
        )
        result_df = materialize(
            clustered_df.mapInArrow(detector, f"{_SEGMENT_SCHEMA}, stop long"),
            "repeats",
        )
        range_dfs.append(result_df.where("stop IS NOT NULL"))
        pending_df = result_df.where("stop IS NULL").drop("stop")
        if pending_df.isEmpty():
            break
        weights_df = aggregate(pending_df, ["anchor"], "sum(weight) AS weight").where(
            "weight > 1"
        )
        candidates_df = salted_join(
            pending_df.drop("weight"), weights_df, ["anchor"], "address"
        )

    ranges_df = union_all(range_dfs).selectExpr(
        f"address div {block_bytes} AS block",
        "address + start AS start",
        "address + stop AS stop",
    )
    output_types = {
        "text": "binary" if as_bytes else "string",
        "n_bytes": "long",
        "n_removed": "long",
        "spans": _SPANS_TYPE,
    }
    schema_df = blocks_df.selectExpr(
        "* EXCEPT (text)",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in output_types.items()),
    )
    cogrouped = blocks_df.groupBy("block").cogroup(ranges_df.groupBy("block"))
    deduplicated_df = cogrouped.applyInArrow(
        lambda rows, ranges: _remove_byte_ranges(rows, ranges, as_bytes),
        schema_df.schema,
    )
    return restore_columns(deduplicated_df, docs, *output_types)


def _materialize_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize the rows with a byte ``address`` and its ``block``, leaving a one-byte gap between texts."""

    def assign_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_address = TaskContext.get().partitionId() << _TASK_SHIFT
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            offsets = next_address + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            next_address = offsets[-1]
            yield batch.append_column("address", pa.array(offsets[:-1]))

    addressed_df = df.mapInArrow(
        assign_addresses, df.selectExpr("*", "0L AS address").schema.toNullable()
    )
    return materialize_bucketed(
        addressed_df.selectExpr("*", f"address div {block_bytes} AS block"), "block"
    )


def _find_candidate_segments(
    blocks_df: DataFrame, length: int, anchor_width: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with the anchor's total ``weight``.

    Only anchors are counted, pre-aggregated per slice of a block. Segments are then extracted for the repeated anchors.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            segments = segment_by_anchors(batch["text"], length, anchor_width)
            rows = pa.table(
                {"block": batch["block"].take(segments.row), **segments._asdict()}
            )
            partial_sums = rows.group_by(
                ["block", "anchor"], use_threads=False
            ).aggregate([("weight", "sum")])
            yield from partial_sums.to_batches()

    def extract_segments(rows: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        repeated_anchors = repeated_anchors.sort_by("anchor")
        anchors, weights = (
            np.append(repeated_anchors[name].to_numpy(), 0)
            for name in ("anchor", "weight")
        )
        segment_batches = []
        for batch in split_batches_by_bytes(rows.to_batches(), _SLICE_BYTES):
            segments = segment_by_anchors(batch["text"], length, anchor_width)
            anchor_idx = np.searchsorted(anchors[:-1], segments.anchor)
            totals = np.where(
                anchors[anchor_idx] == segments.anchor, weights[anchor_idx], 0
            )
            doc_batch = batch.append_column(
                "start", pa.array(np.zeros(len(batch), np.int64))
            )
            segment_batches.append(
                _build_segment_batch(
                    doc_batch,
                    segments._replace(weight=totals).where(totals > 0),
                    length,
                )
            )
        return pa.Table.from_batches(segment_batches)

    repeated_anchors_df = (
        blocks_df.select("block", "text")
        .mapInArrow(count_anchors, "block long, anchor long, weight_sum long")
        .selectExpr(
            "block", "anchor", "sum(weight_sum) OVER (PARTITION BY anchor) AS weight"
        )
        .where("weight > 1")
    )
    texts_df = blocks_df.select("block", "doc_id", "tie", "address", "text")
    return (
        texts_df.groupBy("block")
        .cogroup(repeated_anchors_df.groupBy("block"))
        .applyInArrow(extract_segments, _SEGMENT_SCHEMA)
    )


def _extract_excerpts(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Extract substrings of the texts, each with its document identifiers and ``start`` offset in that document."""
    byte_values, offsets = flatten_string_bytes(batch["text"])
    buffer = byte_values.tobytes()
    buffer_starts = offsets[row_idx] + starts
    texts = pa.array(
        [
            buffer[start:end]
            for start, end in zip(
                buffer_starts.tolist(), (buffer_starts + sizes).tolist()
            )
        ],
        pa.binary(),
    )
    doc_columns = {
        name: batch[name].take(row_idx) for name in ("doc_id", "tie", "address")
    }
    return pa.record_batch(
        doc_columns
        | {"start": batch["start"].to_numpy()[row_idx] + starts, "text": texts}
    )


def _build_segment_batch(
    batch: pa.RecordBatch, segments: Segments, length: int
) -> pa.RecordBatch:
    excerpts = _extract_excerpts(
        batch, segments.row, segments.start, segments.windows + length - 1
    )
    anchor = pa.array(segments.anchor)
    weight = pa.array(segments.weight)
    return excerpts.add_column(0, "anchor", anchor).add_column(1, "weight", weight)


def _make_duplicate_detector(
    length: int, next_width: int, group_segments: int, scratch_dir: str
) -> Callable:
    """Build a function that maps grouped segments to duplicate ranges (non-null ``stop``) and next-pass segments."""

    def detect_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", _BATCH_SEGMENTS):
            row_idx, starts, sizes, is_duplicate = map(
                np.concatenate, zip(*_classify_window_runs(batch, length, scratch_dir))
            )
            doc_offsets = batch["start"].to_numpy()[row_idx] + starts
            ranges = pa.table(
                {
                    "address": batch["address"].take(row_idx),
                    "start": doc_offsets,
                    "stop": doc_offsets + sizes,
                }
            )
            is_pending = ~is_duplicate & (
                batch["weight"].to_numpy()[row_idx] > group_segments
            )
            pending = _extract_excerpts(
                batch, row_idx[is_pending], starts[is_pending], sizes[is_pending]
            )
            next_segments = pa.table(
                _build_segment_batch(
                    pending,
                    segment_by_anchors(pending["text"], length, next_width),
                    length,
                )
            )
            yield from pa.concat_tables(
                [next_segments, ranges.filter(is_duplicate)], promote_options="default"
            ).to_batches()

    return detect_duplicates


def _classify_window_runs(
    batch: pa.RecordBatch, length: int, scratch_dir: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, offset, byte length, is_duplicate) arrays for runs of duplicate or first-seen windows in each group.

    Identical segments are deduplicated first and enter the BWT once, at their earliest position. A segment skips the
    BWT if it has nothing to match: its copies account for the anchor's total weight, or it shares no wider anchor.
    """
    text_ids = batch["text"].dictionary_encode().indices.to_numpy()
    positions = _corpus_positions(batch)
    sizes = pc.binary_length(batch["text"]).to_numpy()
    order = np.argsort(positions)
    first_rows = np.sort(order[np.unique(text_ids[order], return_index=True)[1]])
    duplicate_rows = np.delete(np.arange(len(batch)), first_rows)
    yield duplicate_rows, np.zeros_like(duplicate_rows), sizes[duplicate_rows], np.ones(
        len(duplicate_rows), bool
    )

    candidates = first_rows[
        np.bincount(text_ids)[text_ids[first_rows]]
        < batch["weight"].to_numpy()[first_rows]
    ]
    wide_segments = segment_by_anchors(
        batch["text"].take(candidates), length, max(1, int(_ENTRY_SHARE * length))
    )
    anchor_ids = np.unique(wide_segments.anchor, return_inverse=True)[1]
    matched_idx = np.unique(
        wide_segments.row[np.bincount(anchor_ids, wide_segments.weight)[anchor_ids] > 1]
    )
    unmatched_rows = np.delete(candidates, matched_idx)
    candidates = candidates[matched_idx]
    yield unmatched_rows, np.zeros_like(unmatched_rows), sizes[
        unmatched_rows
    ], np.zeros(len(unmatched_rows), bool)

    if not len(candidates):
        return
    group_offsets = find_run_offsets(batch["anchor"].to_numpy()[candidates])
    chunks = np.split(
        candidates,
        group_offsets[
            find_run_offsets(group_offsets[:-1] // _COLLECTION_SEGMENTS)[1:-1]
        ],
    )
    collections = [Collection(batch["text"].take(chunk), length) for chunk in chunks]
    for bwt_arrays, collection, chunk in zip(
        build_transforms(collections, scratch_dir), collections, chunks
    ):
        class_ids = collection.window_classes(*bwt_arrays)
        window_counts = sizes[chunk] - length + 1
        row_idx = np.repeat(chunk, window_counts)
        offsets = np.arange(len(row_idx)) - np.repeat(
            lengths_to_offsets(window_counts)[:-1], window_counts
        )
        min_positions = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_positions, class_ids, positions[row_idx] + offsets)
        is_duplicate = min_positions[class_ids] < positions[row_idx] + offsets
        bounds = find_run_offsets(2 * row_idx + is_duplicate)
        yield row_idx[bounds[:-1]], offsets[bounds[:-1]], np.diff(
            bounds
        ) + length - 1, is_duplicate[bounds[:-1]]


def _corpus_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return each segment's corpus-order sort key: document rank in the high bits, start offset in the low 32."""
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in ("doc_id", "tie", "address")]
    ).to_numpy()
    segments_per_doc = np.diff(find_run_offsets(batch["address"].to_numpy()[order]))
    positions = batch["start"].to_numpy().copy()
    positions[order] += np.repeat(
        np.arange(len(segments_per_doc)) << 32, segments_per_doc
    )
    return positions


def _remove_byte_ranges(rows: pa.Table, ranges: pa.Table, as_bytes: bool) -> pa.Table:
    """Remove the bytes in the given address ranges from a block's texts."""
    starts, stops = np.sort(ranges["start"].to_numpy()), np.sort(
        ranges["stop"].to_numpy()
    )
    is_span_start = starts > np.append(-1, stops)[:-1]
    starts, stops = starts[is_span_start], stops[np.roll(is_span_start, -1)]
    addresses = rows["address"].to_numpy()
    sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
    first_span_idx = np.searchsorted(starts, addresses)
    end_span_idx = np.searchsorted(starts, addresses + sizes)
    spans = [
        list(
            zip(
                (starts[first:end] - address).tolist(),
                (stops[first:end] - starts[first:end]).tolist(),
            )
        )
        for address, first, end in zip(
            addresses.tolist(), first_span_idx.tolist(), end_span_idx.tolist()
        )
    ]

    def remove_spans(
        text: pa.BinaryScalar, row_spans: list[tuple[int, int]]
    ) -> bytes | str:
        bounds = [
            0,
            *(bound for start, size in row_spans for bound in (start, start + size)),
            None,
        ]
        buffer = memoryview(text.as_buffer())
        parts = [buffer[first:end] for first, end in zip(bounds[::2], bounds[1::2])]
        return (
            b"".join(parts)
            if as_bytes
            else "".join(str(part, "utf-8", "ignore") for part in parts)
        )

    cumulative_removed = lengths_to_offsets(stops - starts)
    output_columns = {
        "text": pa.array(
            map(remove_spans, rows["text"], spans), "binary" if as_bytes else "string"
        ),
        "n_bytes": sizes,
        "n_removed": cumulative_removed[end_span_idx]
        - cumulative_removed[first_span_idx],
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
        ),
    }
    return pa.table(
        {name: rows[name] for name in rows.column_names if name != "text"}
        | output_columns
    )


register_module_by_value(__name__)
