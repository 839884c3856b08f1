"""Cluster near-duplicate embeddings with an epsilon grid order join (Boehm et al., 2001).

Epsilon is sqrt(2 - 2c), the distance between unit vectors with cosine similarity c. Vectors are projected onto the
leading principal components and sorted by their cell in a grid of that width, and intervals of the sorted sequence
are joined recursively. Projection never increases a distance, so interval pairs whose bounding boxes are more than
epsilon apart can be pruned. The join is exact. How much it prunes depends on the variance explained by the leading
components.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from hazecast.llm.components import connected_components, union_components
from hazecast.operators.frames import aggregate
from hazecast.operators.joins import salted_join
from hazecast.operators.numbering import number_all
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize

MIN_COSINE = 0.93
BLOCK_ROWS = 4096

# Subintervals per distributed split, and the interval size at which a task switches to brute-force comparison.
_FAN_OUT, _LEAF_ROWS = 16, 256
# PCA uses at most this many leading dimensions, which bounds the size of the moment matrix.
_PROJECTED = 1024
# Added to epsilon so that rounding errors in the projection cannot prune a true match.
_TOLERANCE = 1e-6

_VALID_VECTOR_CONDITION = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
             AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_near_duplicate_vectors(
    df: DataFrame,
    least_cosine: float = MIN_COSINE,
    dimensions: int = 8,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept`` per vector.

    Two vectors are linked if they have the same label and size and their double-precision cosine similarity is at
    least ``least_cosine``. If ``label_col`` is None, labels are ignored. Identical vectors are compared once and
    weighted by their count, and tasks emit link counts and spanning edges rather than all pairs.

    A vector has no links if it, its label or its id is null, or if it is empty, all zeros, or has a null or
    non-finite element. Rows are deduplicated by id, keeping the one with the smallest hash.
    Empty input returns no rows, and other columns are ignored.
    """
    epsilon = math.sqrt(2 - 2 * least_cosine) + _TOLERANCE
    vectors_df = df.select(
        col(id_col).cast("long"), vector_col, label_col or lit(0)
    ).toDF("id", "vector", "label")
    vectors_df = aggregate(
        vectors_df, ["id"], "min_by(struct(*), xxhash64(vector, label)) AS row"
    ).select("row.*")
    fingerprint_expr = f"IF({_VALID_VECTOR_CONDITION}, concat(hex(xxhash64(label, vector)), '-', hex(xxhash64(vector, label))), NULL)"
    vectors_df = vectors_df.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS family",
        f"{fingerprint_expr} AS fingerprint",
    )
    vectors_df = materialize(vectors_df, "vectors")
    valid_df = vectors_df.where("fingerprint IS NOT NULL")
    distinct_df = aggregate(
        valid_df,
        ["fingerprint", "family"],
        "min(id) AS id",
        "count(*) AS copies",
        "first(vector) AS vector",
    )
    basis = _compute_principal_components(valid_df, dimensions)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        projections = _normalize_vectors(batch, len(basis))[:, : len(basis)] @ basis
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * basis.shape[1], projections.ravel()
        )

    projected_df = distinct_df.withColumn("place", project("vector"))
    grid_df = projected_df.selectExpr(
        "*", f"transform(place, x -> floor(x / {epsilon}D)) AS cell"
    )
    ordered_df, row_count = number_all(grid_df, ["family", "cell", "id"])
    ordered_df = ordered_df.selectExpr("*", f"row_idx div {block_rows} AS block")
    pairs_df = find_candidate_block_pairs(
        ordered_df, math.ceil(row_count / block_rows), basis.shape[1], epsilon
    )
    matches_df = (
        pairs_df.selectExpr(
            "*", "explode(array_distinct(array(first, second))) AS block"
        )
        .join(
            ordered_df.select(
                "block", "row_idx", "id", "family", "copies", "vector", "place"
            ).hint("merge"),
            "block",
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "first",
            "second",
        )
        .groupBy("first", "second")
        .applyInArrow(
            lambda block_pair: _join_blocks(block_pair, least_cosine, epsilon),
            "node long, parent long, links long",
        )
    )
    matches_df = materialize(matches_df, "neighbours")
    components_df = connected_components(
        matches_df.where("node != parent").select("node", "parent")
    )
    linked_df = (
        ordered_df.join(
            aggregate(matches_df, ["node"], "sum(links)").toDF("id", "links"),
            "id",
            "left",
        )
        .join(components_df.toDF("id", "parent"), "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(parent, id) AS least",
        )
        .where("links > 0")
    )
    return salted_join(vectors_df, linked_df, ["fingerprint"], "id", "left").selectExpr(
        "id AS vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(least, id) AS component_id",
        "coalesce(least, id) <=> id AS kept",
    )


def find_candidate_block_pairs(
    ordered_df: DataFrame, num_blocks: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``first`` <= ``second``) that may contain near-duplicates.

    Starts with the full sequence paired with itself and subdivides only the interval pairs that cannot be pruned.
    """
    axes = range(dimensions)
    bounds_exprs = [
        "min(least_family) AS least_family",
        "max(greatest_family) AS greatest_family",
    ]
    bounds_exprs += [
        f"{bound}({bound}{axis}) AS {bound}{axis}"
        for axis in axes
        for bound in ("min", "max")
    ]
    corner_exprs = (
        f"place[{axis}] AS {bound}{axis}" for axis in axes for bound in ("min", "max")
    )
    points_df = ordered_df.selectExpr(
        "block", "family AS least_family", "family AS greatest_family", *corner_exprs
    )
    bounding_boxes_df = materialize(
        aggregate(points_df, ["block"], *bounds_exprs), "boxes"
    )
    squared_gaps = (
        f"pow(greatest(a.min{axis} - b.max{axis}, b.min{axis} - a.max{axis}, 0), 2)"
        for axis in axes
    )
    candidate_condition = f"b.least_family <= a.greatest_family AND sqrt({' + '.join(squared_gaps)}) <= {epsilon}D"

    pairs_df = ordered_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS first", "id AS second"
    )
    span = 1
    while span < num_blocks:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        intervals_df = aggregate(
            bounding_boxes_df.selectExpr("*", f"block div {span} AS part"),
            ["part"],
            *bounds_exprs,
        )
        intervals_df = intervals_df.selectExpr("part", "struct(*)")
        for side in ("first", "second"):
            subintervals_expr = (
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            pairs_df = pairs_df.withColumn(side, expr(subintervals_expr))
        pairs_df = pairs_df.where("first <= second").join(
            intervals_df.toDF("first", "a"), "first"
        )
        pairs_df = (
            pairs_df.join(intervals_df.toDF("second", "b"), "second")
            .where(candidate_condition)
            .select("first", "second")
        )
    return pairs_df


def _normalize_vectors(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Zero-pad and L2-normalize the vectors. Prescaling by a power of two is exact and prevents overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_components(df: DataFrame, dimensions: int) -> np.ndarray:
    """Return the unit vectors' top principal components as orthonormal columns, using moments summed over all rows."""
    width = min(_PROJECTED, df.selectExpr("max(size(vector))").first()[0] or 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in filter(len, batches):
            augmented = np.column_stack(
                [
                    np.ones(len(batch)),
                    _normalize_vectors(batch["vector"], width)[:, :width],
                ]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.flatnonzero(moments), "part": moments[moments != 0]}
        )

    partial_moments_df = df.select("vector").mapInArrow(
        compute_partial_moments, "cell long, part double"
    )
    totals = aggregate(partial_moments_df, ["cell"], "sum(part) AS total").toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        1, moments[0, 0]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :dimensions].copy()


def _join_blocks(table: pa.Table, least_cosine: float, epsilon: float) -> pa.Table:
    """Join a block with itself or another block. Return each linked vector's local link count and union-find parent."""
    table = table.sort_by("row_idx")
    ids, blocks, group_keys, copy_counts = (
        table[column].to_numpy() for column in ("id", "block", "family", "copies")
    )
    unit_vectors = _normalize_vectors(table["vector"].combine_chunks())
    points = (
        table["place"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    link_counts = np.zeros(len(table), np.int64)
    parents = np.arange(len(table))

    def join_intervals(a: slice, b: slice) -> None:
        gaps = np.maximum(
            points[a].min(axis=0) - points[b].max(axis=0),
            points[b].min(axis=0) - points[a].max(axis=0),
        )
        if (
            group_keys[b.start] > group_keys[a.stop - 1]
            or np.linalg.norm(gaps.clip(0)) > epsilon
        ):
            return
        if max(a.stop - a.start, b.stop - b.start) > _LEAF_ROWS:
            for left, right in (
                (left, right) for left in _bisect_slice(a) for right in _bisect_slice(b)
            ):
                if left.start <= right.start:
                    join_intervals(left, right)
            return
        is_match = (unit_vectors[a] @ unit_vectors[b].T >= least_cosine) & (
            group_keys[a, None] == group_keys[b]
        )
        left, right = np.nonzero(np.triu(is_match, 1) if a == b else is_match)
        np.add.at(link_counts, left + a.start, copy_counts[b][right])
        np.add.at(link_counts, right + b.start, copy_counts[a][left])
        union_components(parents, left + a.start, right + b.start)

    boundary = int(np.searchsorted(blocks, blocks[-1]))
    join_intervals(slice(0, boundary or len(table)), slice(boundary, len(table)))
    return pa.table({"node": ids, "parent": ids[parents], "links": link_counts}).filter(
        link_counts > 0
    )


def _bisect_slice(rows: slice) -> list[slice]:
    middle = (rows.start + rows.stop) // 2
    return (
        [rows]
        if rows.stop - rows.start <= _LEAF_ROWS
        else [slice(rows.start, middle), slice(middle, rows.stop)]
    )


register_module_by_value(__name__)
