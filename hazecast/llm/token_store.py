"""Store a tokenized corpus as a directory of shards, each a compressed file containing a wavelet matrix.

A shard is a single-row, Zstandard-compressed Parquet file with the bit planes, their alphabet, and the document IDs
and lengths. Spark commits the files, so task retries leave no partial or duplicate shards on any file system.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, broadcast, col, xxhash64

from hazecast.llm.batches import (
    runs_to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    small_batches,
    split_batches_by_bytes,
)
from hazecast.llm.columns import text_column
from hazecast.llm.tokens import SLICE_BYTES, broadcast_encoder
from hazecast.llm.wavelet import WaveletMatrix
from hazecast.operators.frames import aggregate, records_to_df
from hazecast.operators.tasks import register_module_by_value

SHARD_TOKENS = 1 << 22

# ``part`` is the partition index, in document ID order. ``part_start`` is the shard's token offset in that partition.
_SHARD_SCHEMA = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet array<long>, planes binary"
)


def write_token_store(
    docs_df: DataFrame,
    path: str,
    vocab_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> "TokenStore":
    """Tokenize each document, append ``end_id`` and write the tokens to a new directory in document ID order.

    Each shard holds whole documents totaling about ``shard_tokens`` tokens, or more if one document exceeds that.
    Null or empty text is encoded as just ``end_id``. Every row is stored: null document IDs sort first, and ties
    are broken by text hash. Empty input produces an empty store. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs_df.sparkSession, vocab_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, shard_start, token_offset = [], 0, 0
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"], end_id)
            doc_starts = token_offset + offsets[:-1]
            for start, end in pairwise(find_run_offsets(doc_starts // shard_tokens)):
                if doc_starts[start] // shard_tokens > shard_start // shard_tokens:
                    yield _build_shard(shard_start, *zip(*buffer))
                    buffer, shard_start = [], int(doc_starts[start])
                doc_lengths = np.diff(offsets[start : end + 1])
                buffer.append(
                    (
                        batch["doc_id"][start:end],
                        doc_lengths,
                        token_ids[offsets[start] : offsets[end]],
                    )
                )
            token_offset += len(token_ids)
        if buffer:
            yield _build_shard(shard_start, *zip(*buffer))

    sort_keys = ("doc_id", xxhash64("text"))
    texts_df = docs_df.select(
        col(id_col).cast("long").alias("doc_id"), text_column(text_col).alias("text")
    )
    shards_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    with small_batches(docs_df.sparkSession):
        shards_df.write.options(**options).parquet(path)
    return TokenStore(docs_df.sparkSession, path)


def _build_shard(
    part_start: int,
    doc_ids: Sequence[pa.Array],
    doc_lengths: Sequence[np.ndarray],
    token_ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    all_doc_ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "part_start": [part_start],
            "n_tokens": [matrix.size],
            "doc_ids": pa.ListArray.from_arrays([0, len(all_doc_ids)], all_doc_ids),
            "doc_lengths": [np.concatenate(doc_lengths)],
            "alphabet": [matrix.alphabet.astype(np.int64)],
            "planes": [matrix.planes.tobytes()],
        }
    )


def _load_wavelet_matrix(shard: pa.RecordBatch | pa.Table) -> WaveletMatrix:
    size, alphabet, planes = (
        shard[name][0] for name in ("n_tokens", "alphabet", "planes")
    )
    return WaveletMatrix(size.as_py(), alphabet.values.to_numpy(), planes.as_py())


def open_shard(path: str) -> WaveletMatrix:
    """Load a single shard without Spark, for example in a training data loader."""
    return _load_wavelet_matrix(pq.read_table(path))


class TokenStore:
    """Reader for a token store. Positions are zero-based offsets into the whole corpus.

    With ``batches.small_batches``, a task holds one shard at a time; by default Spark sends about eight per batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        totals = dict(sorted(aggregate(shards_df, ["part"], "sum(n_tokens)").collect()))
        offsets = [
            {"part": part, "before": n}
            for part, n in zip(totals, accumulate(totals.values(), initial=0))
        ]
        # Safe to broadcast: one row per write partition, regardless of the shard count.
        joined_df = shards_df.join(
            broadcast(records_to_df(spark, offsets, "part long, before long")), "part"
        )
        self.n_tokens = sum(totals.values())
        self._shards = joined_df.selectExpr(
            "* EXCEPT (part, part_start, before)", "before + part_start AS start"
        )

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(
            shard: pa.RecordBatch, matrix: WaveletMatrix, start: int
        ) -> dict:
            lengths = shard["doc_lengths"].flatten().to_numpy()
            offsets = lengths_to_offsets(lengths)
            ids = runs_to_binary_array(matrix.tokens(), offsets)
            return {
                "doc_id": shard["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ids,
            }

        return _map_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position`` and ``token_id`` for the given positions, skipping any that are out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(_: pa.RecordBatch, matrix: WaveletMatrix, start: int) -> dict:
            shard_positions = unique_positions[
                slice(*np.searchsorted(unique_positions, [start, start + matrix.size]))
            ]
            return {
                "position": shard_positions,
                "token_id": matrix.access(shard_positions - start).astype(np.int64),
            }

        range_filter = f"start <= {max(positions, default=-1)} AND start + n_tokens > {min(positions, default=0)}"
        return _map_shards(
            self._shards.where(range_filter),
            lookup_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each ID, using two rank queries per bit plane and shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(_: pa.RecordBatch, matrix: WaveletMatrix, __: int) -> dict:
            return {
                "token_id": unique_ids,
                "found": np.fromiter(map(matrix.count, unique_ids), np.int64),
            }

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id long, found long"
        )
        return aggregate(shard_counts_df, ["token_id"], "sum(found) AS occurrences")

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each occurrence of a token: ``position``, ``doc_id`` and ``place`` (offset within the document)."""

        def find_occurrences(
            shard: pa.RecordBatch, matrix: WaveletMatrix, start: int
        ) -> dict:
            positions = matrix.occurrences(token_id)
            offsets = lengths_to_offsets(shard["doc_lengths"].flatten().to_numpy())
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            doc_ids = shard["doc_ids"].flatten().take(doc_indices)
            return {
                "position": start + positions,
                "doc_id": doc_ids,
                "place": positions - offsets[doc_indices],
            }

        matching_shards_df = self._shards.where(array_contains("alphabet", token_id))
        return _map_shards(
            matching_shards_df,
            find_occurrences,
            "position long, doc_id long, place long",
        )


def _map_shards(
    shards_df: DataFrame, shard_fn: Callable[..., dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            yield pa.record_batch(
                shard_fn(shard, _load_wavelet_matrix(shard), shard["start"][0].as_py())
            )

    return shards_df.mapInArrow(map_batches, schema)


register_module_by_value(__name__)
