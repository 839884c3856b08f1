"""SentencePiece encoding and decoding. Encoding uses joins and a Viterbi search over each distinct word's lattice."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from hazecast.llm.batches import (
    lengths_to_offsets,
    materialize_bucketed,
    cache_per_worker,
    find_run_offsets,
    split_batches_by_bytes,
)
from hazecast.llm.columns import sql_let, restore_columns, stash_columns, text_column
from hazecast.llm.piece_model import (
    BYTE_SHIFT,
    ID_MARK,
    MERGE_PLACE_SHIFT,
    PLACE_SHIFT,
    TAIL_CHARS,
    PieceModel,
)
from hazecast.operators.frames import aggregate, evaluate_once_sql, records_to_df
from hazecast.operators.tasks import register_module_by_value

# A block is a run of texts that share one word dictionary. It is built and read one slice at a time.
BLOCK_BYTES = 32 << 20
_SLICE_BYTES = 1 << 20

# A request id packs the task, the block within that task, and the word's slot in the block's dictionary.
# Words are deduplicated within a scope of 1,024 tasks, which bounds the number of requests per word.
_SLOT_BITS, _BLOCK_BITS, _SCOPE_BITS = 26, 14, 10

# Multiplier on the session's shuffle partitions for building lattices, since each word expands to dozens of edges.
_LATTICE_SPREAD = 2
# Substring extraction and the Viterbi search process a word in chunks of this many characters.
_CHUNK_CHARS = 32

_PIECE_SCHEMA = (
    "piece string, before string, edges array<struct<width: int, marks: array<long>>>"
)
_SUFFIX_LOOKUP_SCHEMA = "tail string, lead_ins string, reaches array<int>"


def segment_words(
    words_df: DataFrame, model: PieceModel, keys: Sequence[str]
) -> DataFrame:
    """Replace each normalized, non-empty ``word`` with its token ``ids``. ``keys`` must uniquely identify a row.

    Candidate substrings are joined to the piece table, whose size is bounded by the vocabulary. A character with
    no piece falls back to its bytes or to the unknown id. If the input matches a BPE piece exactly, BPE merges it
    into that piece, so an edge from the start of the word takes precedence over all others.
    """
    passthrough_cols = [
        name for name in words_df.columns if name not in (*keys, "word")
    ]
    pieces_df = records_to_df(
        words_df.sparkSession, list(model.piece_table()), _PIECE_SCHEMA
    )
    candidate_edges = "IF(get(edges, 0).width = stop, slice(edges, 1, 1), edges)"
    fallback = _fallback_marks(model)
    if model.is_unigram:
        candidate_edges = "edges"
        fallback = f"array_prepend({fallback}, 0L)"
    edges = (
        f"coalesce({candidate_edges}, array(struct(1 AS width, {fallback} AS marks)))"
    )
    positions_df = (
        _candidate_substrings(_chunk_words(words_df, model), model)
        .join(broadcast(pieces_df), "piece", "left")
        .where(
            "IF(before IS NULL, width = 1, width = stop OR NOT contains(before, substring(word, stop - width, 1)))"
        )
        .selectExpr(
            *keys,
            *(f"IF(stop = 1, {name}, NULL) AS {name}" for name in passthrough_cols),
            f"struct(bigint(skipped + stop) AS stop, {edges} AS edges) AS place",
        )
    )
    passthrough_aggs = (f"first({name}, true) AS {name}" for name in passthrough_cols)
    lattices_df = aggregate(
        positions_df, keys, "collect_list(place) AS unordered", *passthrough_aggs
    )
    ids = f"transform({_viterbi_expression(model)}, mark -> int(mark & {(1 << BYTE_SHIFT) - 1})) AS ids"
    return lattices_df.selectExpr(
        "*", evaluate_once_sql(places="sort_array(unordered)")
    ).selectExpr(*keys, *passthrough_cols, ids)


def _viterbi_expression(model: PieceModel) -> str:
    """Build the SQL for a Viterbi search over ``places``. The state holds the best path to each position, so an edge
    of n characters extends the n-th path from the end.

    After each chunk, paths further back than the longest piece are pruned. Marks common to all remaining paths no
    longer affect comparisons and are moved to ``settled``, so the cost per step does not grow with word length.
    """
    path = "element_at(paths, -edge.width)"
    id_shift = f"shiftleft(place.stop, {PLACE_SHIFT})"
    shift = f"IF(mark > {ID_MARK // 2}, {id_shift}, shiftleft(place.stop, {MERGE_PLACE_SHIFT}))"
    marks = f"transform(edge.marks, mark -> mark + {shift})"
    without_merges = f"array_append({path}, edge.marks[0] + {id_shift})"
    extended = f"IF(size(edge.marks) = 1, {without_merges}, sort_array(concat({path}, {marks})))"
    first_path_marks = "recent[0]"
    if model.is_unigram:
        extended = f"concat(array({path}[0] + edge.marks[0]), slice({path}, 2, size({path})), slice({marks}, 2, 4))"
        first_path_marks = "slice(recent[0], 2, size(recent[0]))"
    chunk_chars = _get_chunk_chars(model)
    lookback = model.longest_piece
    best_paths = f"""aggregate(slice(places, first, {chunk_chars}), state.paths,
        (paths, place) -> array_append(paths, array_min(transform(place.edges, edge -> {extended}))))"""
    pruned = f"""struct(concat(state.settled, filter(shared, mark -> mark >= {ID_MARK})) AS settled,
        transform(recent, one -> array_except(one, shared)) AS paths)"""
    pruned = sql_let(
        "shared",
        f"aggregate(recent, {first_path_marks}, (so_far, one) -> array_intersect(so_far, one))",
        pruned,
    )
    pruned = sql_let("recent", f"slice({best_paths}, -{lookback}, {lookback})", pruned)
    return f"""aggregate(
        sequence(1, size(places), {chunk_chars}),
        struct(CAST(array() AS array<long>) AS settled, array(array(-1L)) AS paths),
        (state, first) -> IF(first + {chunk_chars} > size(places), struct(state.settled, {best_paths} AS paths), {pruned}),
        state -> sort_array(concat(state.settled, filter(element_at(state.paths, -1), mark -> mark >= {ID_MARK}))))"""


def _get_chunk_chars(model: PieceModel) -> int:
    return max(_CHUNK_CHARS, model.longest_piece)


def _chunk_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Explode each word into one row per chunk, because the cost of ``substring`` is linear in its offset.

    Chunks after the first overlap the previous one by ``context`` characters, so pieces can span chunk boundaries.
    ``skipped`` is the offset in the word at which the chunk, including that overlap, starts.
    """
    chunk_chars = _get_chunk_chars(model)
    overlap = max(model.longest_piece, TAIL_CHARS)
    return (
        words_df.selectExpr(
            "* EXCEPT (word)",
            evaluate_once_sql(
                parts=f"regexp_extract_all(word, '(?s).{{1,{chunk_chars}}}', 0)"
            ),
        )
        .selectExpr("*", "posexplode(parts) AS (part, own)")
        .selectExpr(
            "* EXCEPT (parts, part, own)",
            f"concat_ws('', right(get(parts, part - 1), {overlap}), own) AS word",
            f"IF(part > 0, {overlap}, 0) AS context",
            f"greatest(part * {chunk_chars} - {overlap}, 0) AS skipped",
        )
    )


def encode_pieces(
    docs_df: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    read_back: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and the SentencePiece ``ids`` of each row's full text.

    With ``read_back``, the ids are also decoded into a ``decoded`` column for round-trip validation.
    Texts are never shuffled. Each block is stored dictionary-encoded, bucketed by block. Only its distinct words
    are shuffled to :func:`segment_words`, and their ids are shuffled back to the requesting blocks.

    The ids match the SentencePiece library, except that a model without byte pieces emits one unknown id per
    unknown character. Ties between merges go to the leftmost, and ties between segmentations go to the one whose
    first differing piece has the smaller id. A null or empty text has no ids. Each input row produces one output
    row, including duplicates and rows with nulls, and empty input produces empty output. Output columns replace
    ``keep`` columns of the same name.
    """
    spark = docs_df.sparkSession
    proto = Path(model_path).read_bytes()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts_df = docs_df.select(
        struct(*keep).alias("kept"), coalesce(text_column(text), lit("")).alias("text")
    )
    block_schema = StructType.fromDDL(
        "block long, words array<string>, word_counts binary, word_order binary"
    )
    block_schema.add(texts_df.select(array("kept").alias("kept")).schema["kept"])
    get_model = cache_per_worker(spark, PieceModel, proto)
    splitter = _build_splitter(get_model, block_bytes)
    blocks_df = materialize_bucketed(
        texts_df.mapInArrow(splitter, block_schema.toNullable()), "block"
    )

    requests_df = (
        blocks_df.selectExpr("block", "posexplode(words) AS (slot, word)")
        .selectExpr(
            "word",
            f"xxhash64(word, shiftright(block, {_BLOCK_BITS + _SCOPE_BITS})) AS home",
            f"shiftleft(block, {_SLOT_BITS}) + slot AS request",
        )
        .repartition(num_partitions * _LATTICE_SPREAD, "home")
    )
    distinct_words_df = aggregate(
        requests_df, ["home", "word"], "collect_list(request) AS requests"
    )
    # Words stay in their partition until segmented, so a fixed-width surrogate key can identify a word of any length.
    keyed_words_df = distinct_words_df.selectExpr(
        "*", "monotonically_increasing_id() AS number"
    )
    word_tokens_df = (
        segment_words(keyed_words_df, PieceModel(proto), ["home", "number"])
        .select("requests", "ids")
        .mapInArrow(
            _group_results_by_block,
            "block long, slots binary, lengths binary, ids binary",
        )
    )
    output_types = {"ids": "array<int>"} | ({"decoded": "string"} if read_back else {})
    template_df = blocks_df.selectExpr(
        "kept[0] AS kept",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in output_types.items()),
    )
    encoded_df = (
        blocks_df.drop("words")
        .groupBy("block")
        .cogroup(word_tokens_df.groupBy("block"))
        .applyInArrow(
            lambda slices, word_tokens: _assemble_results(
                slices, word_tokens, get_model() if read_back else None
            ),
            template_df.schema,
        )
    )
    return encoded_df.select(
        *(
            col("kept")[name].alias(name)
            for name in keep
            if name.lower() not in output_types
        ),
        *output_types,
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode arrays of token ids into a ``text`` column, replacing any existing column of that name.

    A null array decodes to null. Control ids and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. A literal U+2581 (the whitespace marker) in the original text decodes to a space.
    """
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, Path(model_path).read_bytes()
    )

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_model().decode(batch[start : start + 256])
                for start in range(0, len(batch), 256)
            ]
        )

    return restore_columns(
        stash_columns(df, ids=col(ids)).withColumn("text", decode("ids")), df, "text"
    )


def _candidate_substrings(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return one row per ``piece`` of ``width`` characters that could be the longest piece suffix ending at ``stop``.

    A lookup on the last few characters limits the possible widths, so most substrings are never extracted.
    """
    suffix_lookup_df = records_to_df(
        words_df.sparkSession, list(model.reach_table()), _SUFFIX_LOOKUP_SCHEMA
    )
    suffix = f"IF(stop >= {TAIL_CHARS}, substring(word, stop - {TAIL_CHARS - 1}, {TAIL_CHARS}), NULL) AS tail"
    preceding_char = f"substring(word, stop - {TAIL_CHARS}, 1)"
    max_width = f"IF(stop > {TAIL_CHARS}, get(reaches, instr(lead_ins, {preceding_char}) - 1), NULL) AS reach"
    suffix_width = f"{TAIL_CHARS} - int(lead_ins IS NULL)"
    min_width = f"IF(lead_ins IS NULL, 1, {TAIL_CHARS} + int(reach IS NOT NULL))"
    return (
        words_df.selectExpr("*", "explode(sequence(context + 1, length(word))) AS stop")
        .selectExpr("*", suffix)
        .join(broadcast(suffix_lookup_df), "tail", "left")
        .selectExpr("*", max_width)
        .selectExpr(
            "*",
            f"explode(sequence({min_width}, least(stop, coalesce(reach, {suffix_width})))) AS width",
        )
        .selectExpr(
            *words_df.columns,
            "stop",
            "width",
            "substring(word, stop - width + 1, width) AS piece",
        )
    )


def _fallback_marks(model: PieceModel) -> str:
    """Build SQL for the fallback marks of the character in ``piece``. Avoids SQL lambdas, which disable codegen."""
    last_char_mark = ID_MARK - (1 << PLACE_SHIFT)
    if model.first_byte_id is None:
        return f"array({last_char_mark + model.processor.unk_id()})"
    byte_template = "bigint(conv(hex(substring(binary(piece), {}, 1)), 16, 10))"
    marks = (
        f"{last_char_mark + (n << BYTE_SHIFT) + model.first_byte_id} + {byte_template.format(n + 1)}"
        for n in range(4)
    )
    return f"slice(array({', '.join(marks)}), 1, octet_length(piece))"


def _build_splitter(get_model: Callable[[], PieceModel], block_bytes: int) -> Callable:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << _BLOCK_BITS)
        buffer = []
        buffered_bytes = 0
        for batch in split_batches_by_bytes(batches, min(_SLICE_BYTES, block_bytes)):
            buffer.append(
                (
                    pa.concat_arrays([batch["kept"]]),
                    *get_model().words(batch["text"].to_pylist()),
                )
            )
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from _iter_block_rows(next(block_ids), buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from _iter_block_rows(next(block_ids), buffer)

    return split_into_blocks


def _iter_block_rows(
    block_id: int, slices: list[tuple[pa.Array, pa.DictionaryArray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice. The first holds the block's dictionary, sorted by frequency so most slots are small."""
    merged = pa.concat_arrays(
        [words.dictionary for _, words, _ in slices]
    ).dictionary_encode()
    frequencies = np.concatenate(
        [np.bincount(words.indices.to_numpy()) for _, words, _ in slices]
    )
    frequency_order = np.argsort(
        -np.bincount(merged.indices.to_numpy(), frequencies), kind="stable"
    )
    slots = np.argsort(frequency_order)[merged.indices.to_numpy()]
    dictionary = merged.dictionary.take(frequency_order)
    for passthrough, words, word_counts in slices:
        yield pa.record_batch(
            {
                "block": [block_id],
                "words": pa.ListArray.from_arrays([0, len(dictionary)], dictionary),
                "word_counts": [_compress_int32(word_counts)],
                "word_order": [_compress_int32(slots[words.indices.to_numpy()])],
                "kept": pa.ListArray.from_arrays([0, len(passthrough)], passthrough),
            }
        )
        slots = slots[len(words.dictionary) :]
        dictionary = dictionary[:0]


def _group_results_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each batch's token ids into one row per requesting block."""
    for batch in filter(len, batches):
        requests = batch["requests"].flatten().to_numpy()
        order, rows = np.argsort(requests), []
        requests = requests[order]
        word_indices = batch["requests"].value_parent_indices().to_numpy()[order]
        for start, end in pairwise(find_run_offsets(requests >> _SLOT_BITS)):
            ids = batch["ids"].take(word_indices[start:end])
            rows.append(
                {
                    "block": requests[start] >> _SLOT_BITS,
                    "slots": _compress_int32(requests[start:end] % (1 << _SLOT_BITS)),
                    "lengths": _compress_int32(ids.value_lengths().to_numpy()),
                    "ids": _compress_int32(ids.flatten().to_numpy()),
                }
            )
        yield pa.RecordBatch.from_pylist(rows)


def _assemble_results(
    slices: pa.Table, word_tokens: pa.Table, decoder: PieceModel | None
) -> pa.Table:
    slots, lengths, ids = (
        _decompress_int32(*word_tokens[name].to_pylist())
        for name in ("slots", "lengths", "ids")
    )
    ids_by_slot = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        np.argsort(slots)
    )
    tables = []
    for passthrough, word_counts, word_order in zip(
        slices["kept"], slices["word_counts"], slices["word_order"]
    ):
        ordered_ids = ids_by_slot.take(_decompress_int32(word_order.as_py()))
        text_offsets = ordered_ids.offsets.take(
            lengths_to_offsets(_decompress_int32(word_counts.as_py()))
        )
        columns = {
            "kept": passthrough.values,
            "ids": pa.ListArray.from_arrays(text_offsets, ordered_ids.values),
        }
        tables.append(
            pa.table(
                columns
                | ({"decoded": decoder.decode(columns["ids"])} if decoder else {})
            )
        )
    return pa.concat_tables(tables)


def _compress_int32(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with Zstandard after splitting them into byte planes."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_int32(*compressed: bytes) -> np.ndarray:
    planes = (
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
        for data in compressed
    )
    return np.frombuffer(b"".join(part.T.tobytes() for part in planes), "<i4")


register_module_by_value(__name__)
