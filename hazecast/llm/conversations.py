"""Detect faulty conversation turns and repair role order with a minimum-cost edit script.

The dynamic program uses square-root checkpointing. A conversation of n turns is split into about sqrt(n) blocks of
about sqrt(n) turns, and backward cost vectors are stored only at block boundaries. Each block recomputes its own
vectors during the forward pass. Each block is one row, so even the longest conversation is distributed across the
cluster, and no task holds more than sqrt(n) of its turns or sqrt(n) of its checkpoints.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import astuple
from functools import cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hazecast.errors import ConfigurationError
from hazecast.llm.batches import flatten_string_bytes, find_run_offsets, cluster_by_key
from hazecast.llm.columns import (
    restore_columns,
    stash_columns,
    text_column,
    drop_stashed_column,
)
from hazecast.llm.role_edits import END, START, STATES, UNUSABLE, EditCosts
from hazecast.operators.frames import aggregate
from hazecast.operators.joins import salted_join
from hazecast.operators.numbering import number_all
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize

FAULTS = ("blank", "duplicate", "truncated")

# Break ties within a turn by a text prefix of this length and then by a digest, to keep the sort key small.
_PREFIX_CHARS = 64

_LAST_CHARACTER = r"right(btrim(text, ' \t\n\u000B\u000C\r'), 1)"
_EDITS_TYPE = (
    "array<struct<offset: int, edit: string, cost: long, state: int, new_role: string>>"
)


def build_edit_script(turns_df: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Build the edit script: a row per input row (``conv_id``, ``turn``, ``role``, ``text``), plus inserted rows.

    ``fault`` is the first match among 'blank' (whitespace only), 'duplicate' (same role and text earlier in the
    conversation) and 'truncated' (no trailing ``.``, ``!`` or ``?``). ``illegal`` flags an invalid transition from
    the previous role. ``edit`` is K (keep), R (reassign the role), D (delete, required for blank and duplicate rows)
    or I (insert an empty turn), with its ``cost`` and, unless the row is deleted, its ``new_role``. ``step``
    increases within a conversation. Ties between minimum-cost scripts are broken lexicographically by their edits.

    Rows are ordered by turn (nulls first), role, text prefix and text digest. Null text becomes an empty string.
    Roles are matched by their first letter, and a null role is never valid. Rows with a null ``conv_id`` form one
    conversation. Repeated rows are flagged as duplicates. Texts are checked in full regardless of length. Empty
    input returns no rows. Other columns are preserved and are null in inserted rows; those that share a name with
    an output column are overwritten.
    """
    if min(astuple(costs)) <= 0:
        raise ConfigurationError(f"all costs must be above zero: {costs}")
    text = coalesce(text_column("text"), lit(""))
    working_df = stash_columns(
        turns_df,
        talk=struct("conv_id"),
        turn=col("turn"),
        role=text_column("role"),
        text=text,
    )
    working_df = drop_stashed_column(working_df, turns_df, "text").selectExpr(
        "*",
        f"left(text, {_PREFIX_CHARS}) AS opening",
        "unhex(sha2(text, 256)) AS digest",
        f"{_LAST_CHARACTER} AS closing",
        "spark_partition_id() AS origin",
    )
    ordered_df, _ = number_all(
        working_df, ["talk", "turn", "role", "opening", "digest", "origin"]
    )
    blocks_df = materialize(_split_into_blocks(_flag_faults(ordered_df)), "blocks")
    script_df = (
        _compute_edits(
            materialize(_add_cost_checkpoints(blocks_df, costs), "checkpoints"), costs
        )
        .join(ordered_df.drop("talk").hint("merge"), "row_idx", "left")
        .selectExpr(
            "* EXCEPT (text, new_role)",
            "talk.conv_id",
            "coalesce(text, '') AS text",
            "IF(edit = 'K', role, new_role) AS new_role",
        )
    )
    return restore_columns(
        script_df,
        turns_df,
        "conv_id",
        "text",
        "step",
        "fault",
        "illegal",
        "edit",
        "cost",
        "new_role",
    )


def apply_edit_script(script_df: DataFrame) -> DataFrame:
    """Apply an edit script and return the repaired turns as ``conv_id``, ``step``, ``role`` and ``text``."""
    return script_df.where("edit != 'D'").selectExpr(
        "conv_id", "step", "new_role AS role", "text"
    )


def audit_conversations(script_df: DataFrame) -> DataFrame:
    """Summarise an edit script per conversation: missing turn numbers, faults, illegal transitions and ``cost``.

    ``audit`` concatenates the edit codes, and ``repaired_sha256`` hashes the ``role:text`` lines of the repaired
    turns. Partial digests cannot be merged, so each conversation is streamed through one task, a batch at a time.
    """
    columns = ("step", "turn", "fault", "illegal", "edit", "cost")
    line_expr = r"binary(coalesce(concat('\n', new_role, ':', text), '')) AS line"
    steps_df = materialize(
        script_df.selectExpr("conv_id", *columns, line_expr), "script"
    )
    counts_df = aggregate(
        steps_df,
        ["conv_id"],
        "IF(count(turn) = 0, 0, try_subtract(max(turn) - (count(DISTINCT turn) - 1), min(turn))) AS gaps",
        *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS),
        "count_if(illegal) AS illegal",
        "sum(cost) AS cost",
    )
    schema = steps_df.selectExpr(
        "conv_id AS talk", "edit AS audit", "edit AS repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(schema)
    summaries_df = cluster_by_key(
        steps_df.select("conv_id", "step", "edit", "line"), "conv_id", "step"
    ).mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(chunk, arrow_schema)
            for chunk in batched(_summarise_conversations(batches), 4096)
        ),
        schema,
    )
    return counts_df.join(summaries_df.hint("merge"), expr("conv_id <=> talk")).drop(
        "talk"
    )


def _summarise_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each conversation's edit codes and digest. Lines are newline-prefixed; the first newline is not hashed."""
    for conv_id, runs in groupby(
        (run for batch in batches for run in _iter_conversation_runs(batch)),
        itemgetter(0),
    ):
        audit = bytearray()
        digest = hashlib.sha256()
        has_lines = False
        for _, edits, lines in runs:
            audit += edits
            digest.update(lines if has_lines else lines[1:])
            has_lines |= len(lines) > 0
        yield {
            "talk": conv_id,
            "audit": audit.decode(),
            "repaired_sha256": digest.hexdigest(),
        }


def _iter_conversation_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over runs of equal ``conv_id``, returning the id and zero-copy byte views of the edits and lines."""

    def slice_by_run(column: str) -> Iterator[memoryview]:
        data, offsets = flatten_string_bytes(batch[column])
        return (
            data[start:end].data
            for start, end in pairwise(offsets[run_offsets].tolist())
        )

    run_offsets = find_run_offsets(
        batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    return zip(
        batch["conv_id"].take(run_offsets[:-1]).to_pylist(),
        slice_by_run("edit"),
        slice_by_run("line"),
    )


def _flag_faults(ordered_df: DataFrame) -> DataFrame:
    """Return each row's ``fault`` and role ``initial`` with its conversation's ``first`` row and size; drop the text."""
    initial_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS initial"
    turns_df = ordered_df.selectExpr(
        "talk", "row_idx", "struct(role, digest) AS said", initial_expr, "closing"
    )
    sizes_df = aggregate(
        turns_df, ["talk"], "min(row_idx) AS first", "count(*) AS turns"
    )
    duplicates_df = aggregate(
        turns_df, ["talk", "said"], "min(row_idx) AS first_said", "count(*) AS times"
    ).where("times > 1")
    flagged_df = salted_join(
        turns_df, duplicates_df, ["talk", "said"], "row_idx", "left"
    ).selectExpr(
        *("talk", "row_idx", "initial"),
        """CASE WHEN closing = '' THEN 'blank' WHEN first_said < row_idx THEN 'duplicate'
                WHEN closing NOT IN ('.', '!', '?') THEN 'truncated' END AS fault""",
    )
    return salted_join(flagged_df, sizes_df, ["talk"], "row_idx", "left")


def _split_into_blocks(flagged_df: DataFrame) -> DataFrame:
    """Return a row per conversation and ``block`` with its start index, ``symbols``, ``faults`` and ``initials``.

    Each block's last row is replicated into the next block, so ``initials`` starts with the preceding role, if any.
    """
    usable_cases = (
        "WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial)"
    )
    symbol_expr = f"concat(CASE {usable_cases} ELSE '{UNUSABLE}' END, IF(row_idx = first + turns - 1, '{END}', ''))"
    current_block, next_row_block = (
        f"int(least(row_idx - first + {offset}, turns - 1) div ceil(sqrt(turns)))"
        for offset in (0, 1)
    )
    grouped_df = aggregate(
        flagged_df.selectExpr(
            "*",
            f"{symbol_expr} AS symbol",
            f"explode(sequence({current_block}, {next_row_block})) AS block",
        ),
        ["talk", "first", "block"],
        "sort_array(collect_list(struct(row_idx, symbol, initial, fault))) AS rows",
    )
    return grouped_df.selectExpr(
        "*", "slice(rows, IF(block = 0, 1, 2), size(rows)) AS own"
    ).selectExpr(
        *("talk", "first", "block"),
        "own[0].row_idx AS start",
        "array_join(own.symbol, '') AS symbols",
        "own.fault AS faults",
        "array_join(rows.initial, '') AS initials",
    )


def _add_cost_checkpoints(blocks_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the cost vector at the end of each block, minus its minimum, by folding block transition costs backwards."""
    transitions_df = blocks_df.withColumn(
        "crossing", _apply_per_block(costs.crossing, "array<array<double>>", "symbols")
    )
    min_plus_expr = "transform(crossing, from_state -> array_min(zip_with(from_state, later[0], (a, b) -> a + b)))"
    vectors_expr = f"""aggregate(
        reverse(slice(crossings, 2, size(crossings))),
        array(array_repeat(0D, {len(STATES)})),
        (later, crossing) -> array_prepend(later, {min_plus_expr}))"""
    checkpoints_df = _collect_in_block_order(transitions_df, "crossing").selectExpr(
        "talk", f"posexplode({vectors_expr}) AS (block, vector)"
    )
    return blocks_df.join(checkpoints_df.hint("merge"), ["talk", "block"]).selectExpr(
        *blocks_df.columns,
        "transform(vector, cost -> cost - array_min(vector)) AS checkpoint",
    )


def _compute_edits(blocks_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return one row per edit, chaining the blocks' entry-to-exit state mappings to find each block's entry state."""
    exits_df = blocks_df.withColumn(
        "exit", _apply_per_block(costs.exits, "array<int>", "symbols", "checkpoint")
    )
    states_expr = f"aggregate(exits, array({START}), (states, exit) -> array_append(states, exit[element_at(states, -1)]))"
    entries_df = _collect_in_block_order(exits_df, "exit").selectExpr(
        "talk", f"posexplode({states_expr}) AS (block, entry)"
    )
    edits_df = blocks_df.join(entries_df.hint("merge"), ["talk", "block"]).select(
        "*",
        _apply_per_block(
            costs.walk, _EDITS_TYPE, "symbols", "checkpoint", "entry"
        ).alias("edits"),
    )
    role_pair_expr = "substring(initials, one.offset + int(block > 0), 2)"
    # At most two rows are inserted before a turn. Their row indices are negative to match no row, and vary by turn.
    return (
        edits_df.selectExpr("*", "posexplode(edits) AS (number, one)")
        .where(f"one.edit != '{END}'")
        .selectExpr(
            *("talk", "one.edit", "one.cost", "one.new_role"),
            "3 * (start - first) + number AS step",
            "IF(one.edit = 'I', NULL, faults[one.offset]) AS fault",
            f"one.edit != 'I' AND start + one.offset > first AND {role_pair_expr} NOT IN ('su', 'ua', 'au') AS illegal",
            "IF(one.edit = 'I', -1 - start - one.offset, start + one.offset) AS row_idx",
        )
    )


def _collect_in_block_order(blocks_df: DataFrame, column: str) -> DataFrame:
    return aggregate(
        blocks_df,
        ["talk"],
        f"sort_array(collect_list(struct(block, {column}))).{column} AS {column}s",
    )


def _apply_per_block(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply a function to each block's columns. Results are cached per batch, as most blocks are short and repeat."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(arguments: pa.Array) -> pa.Array:
        cached_func = cache(func)
        rows = zip(*(field.to_pylist() for field in arguments.flatten()))
        return pa.array(
            [
                cached_func(*(tuple(x) if isinstance(x, list) else x for x in row))
                for row in rows
            ],
            arrow_type,
        )

    return apply.asNondeterministic()(struct(*columns))


register_module_by_value(__name__)
