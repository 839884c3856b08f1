"""Joins that handle key skew on the large side."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from hazecast.functions import geo
from hazecast.operators.chunks import time_chunk
from hazecast.operators.frames import lookup_join

SALT_BUCKETS = 8


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join that salts each key of ``fact_df`` into ``SALT_BUCKETS`` buckets by hashing ``spread_by``.

    Salting also forces dedicated shuffles for the join, which adaptive query execution needs to split skewed
    partitions further. It cannot do so when one side reuses the partitioning of an aggregate on the same keys.
    """
    salted_df = fact_df.selectExpr(
        "*", f"pmod(hash({spread_by}), {SALT_BUCKETS}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt"
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_by_chunk(
    hourly_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    coverage_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join large per-series records, such as models, to rows whose ``_chunk`` is the time chunk of their ``ts``.

    ``coverage_df`` is any cheap table with the keys and timestamps of ``hourly_df``. Each ``lookup_df`` row is
    replicated once per chunk, so a short series needs one copy and a long one stays distributed across its chunks.
    """
    chunks_df = coverage_df.selectExpr(
        *keys, f"{time_chunk('ts')} AS _chunk"
    ).distinct()
    return lookup_join(
        hourly_df, chunks_df.join(lookup_df, list(keys)), [*keys, "_chunk"], how
    )


def radius_join(
    centres: DataFrame, points: DataFrame, radius_m: float, spread_by: str
) -> DataFrame:
    """Spatially join each centre to the points within ``radius_m`` and add ``distance_m``.

    Both inputs need ``latitude`` and ``longitude``, which are dropped from the result. Points are indexed
    on a 3D grid whose cell size is the search diameter, so each search area overlaps two cells per axis
    and an equi-join on eight cells finds every pair exactly once.
    """
    cell_size = 2 * (radius_m + 1)
    axes = geo.cartesian_m("latitude", "longitude")
    cell_keys = ("_x", "_y", "_z")
    has_valid_coords = geo.is_on_earth("latitude", "longitude")
    indexed_points_df = points.where(has_valid_coords).selectExpr(
        "*",
        *(
            f"floor({axis} / {cell_size}D) AS {name}"
            for axis, name in zip(axes, cell_keys)
        ),
    )
    candidate_cells = (
        ", ".join(
            f"floor({axis} / {cell_size}D - 0.5D) + {offset} AS {name}"
            for axis, offset, name in zip(axes, offsets, cell_keys)
        )
        for offsets in product((0, 1), repeat=3)
    )
    probes_df = centres.where(has_valid_coords).selectExpr(
        "* EXCEPT (latitude, longitude)",
        "latitude AS _latitude",
        "longitude AS _longitude",
        f"inline(array({', '.join(f'struct({cell})' for cell in candidate_cells)}))",
    )
    distance = geo.great_circle_m("_latitude", "_longitude", "latitude", "longitude")
    return (
        salted_join(indexed_points_df, probes_df, cell_keys, spread_by)
        .selectExpr(
            "* EXCEPT (_x, _y, _z, _latitude, _longitude, latitude, longitude)",
            f"{distance} AS distance_m",
        )
        .where(f"distance_m <= {radius_m}D")
    )
