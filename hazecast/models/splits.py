"""Chronological holdout and walk-forward validation splits, per city or across all cities.

Rows are ordered by time and assigned to segments: 0 is the initial training set, 1 to ``folds`` are the validation
folds, and the last is the holdout. A segment's *stage* trains on all earlier rows and evaluates on that segment.
"""

import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame

from hazecast.errors import ConfigurationError, EmptyStageError
from hazecast.features.definitions import FEATURES
from hazecast.functions import clock
from hazecast.functions.values import sql_string_list
from hazecast.operators.chunks import time_chunk
from hazecast.operators.frames import aggregate, records_to_df, unpivot_sql
from hazecast.operators.numbering import number_all, with_group_row_index
from hazecast.operators.quantiles import SKETCH_ACCURACY
from hazecast.settings import FIRST_FIT_SHARE, FOLD_COUNT, HOUR_KEY, TEST_SHARE
from hazecast.storage.scratch import materialize

# Metrics are unreliable for stages with fewer evaluation rows than this.
SMALL_STAGE_ROWS = 10

_NULL_PROBE_ROWS = 100


@dataclass(frozen=True)
class Split:
    """Split fractions and fold count that determine the segment boundaries."""

    test_share: float = TEST_SHARE
    first_fit_share: float = FIRST_FIT_SHARE
    folds: int = FOLD_COUNT

    def __post_init__(self):
        if not (
            0 < self.test_share < 1 and 0 < self.first_fit_share < 1 and self.folds >= 1
        ):
            raise ConfigurationError(
                f"shares must lie between 0 and 1, with at least one fold: {self}"
            )

    @property
    def fold_segments(self) -> range:
        return range(1, self.folds + 1)

    @property
    def test_segment(self) -> int:
        return self.folds + 1

    @property
    def scored_segments(self) -> range:
        return range(1, self.test_segment + 1)

    @property
    def names(self) -> list[str]:
        return ["base", *(f"fold_{fold}" for fold in self.fold_segments), "test"]

    def name_of(self, segment: str) -> str:
        return f"array({sql_string_list(self.names)})[{segment}]"

    def train_rows(self, count: str) -> str:
        """Return SQL for the number of training rows out of ``count`` total rows."""
        return _floor_fraction_sql(count, 1 - Fraction(str(self.test_share)))

    def cuts(self, count: str) -> list[str]:
        """Return SQL for each segment's start index, followed by ``count``. The last fold takes the remainder."""
        train_size = self.train_rows(count)
        base_size = _floor_fraction_sql(train_size, Fraction(str(self.first_fit_share)))
        fold_starts = (
            f"({base_size} + {i} * (({train_size} - {base_size}) DIV {self.folds}))"
            for i in range(self.folds)
        )
        return ["0L", *fold_starts, train_size, count]


def _floor_fraction_sql(count: str, share: Fraction) -> str:
    """Return SQL for ``floor(count * share)``, using integer arithmetic to avoid floating-point error."""
    share = share.limit_denominator(10_000)
    return f"({count} * {share.numerator} DIV {share.denominator})"


def _segment_index_sql(boundaries: Sequence) -> str:
    return " + ".join(f"int(row_idx >= {boundary})" for boundary in boundaries[1:-1])


def split_per_city(rows: DataFrame, split: Split = Split()) -> DataFrame:
    """Add per-city ``row_idx`` and ``segment`` columns, and a ``cuts`` array of the city's segment boundaries."""
    indexed_df = with_group_row_index(rows, ["city_id"], ["ts"], time_chunk("ts"))
    boundaries = split.cuts("group_rows")
    return indexed_df.selectExpr(
        "*", f"array({', '.join(boundaries)}) AS cuts"
    ).selectExpr(
        "*",
        f"{_segment_index_sql([f'cuts[{i}]' for i in range(len(boundaries))])} AS segment",
    )


def city_stages(features: DataFrame, split: Split = Split()) -> DataFrame:
    """Return the training and evaluation row counts and the evaluation time range for each city and stage."""
    time_ranges_df = aggregate(
        split_per_city(materialize(features.select(*HOUR_KEY), "feature-hours"), split),
        ["city_id", "cuts"],
        *(
            f"{agg_func}(ts) FILTER (WHERE segment = {segment}) AS {agg_func}_{segment}"
            for segment in split.scored_segments
            for agg_func in ("min", "max")
        ),
    )
    stages = {
        split.names[segment]: {
            "fit_rows": f"cuts[{segment}]",
            "scored_rows": f"cuts[{segment + 1}] - cuts[{segment}]",
            "scored_from": f"min_{segment}",
            "scored_to": f"max_{segment}",
        }
        for segment in split.scored_segments
    }
    return time_ranges_df.selectExpr(
        "city_id", unpivot_sql("stage", stages)
    ).selectExpr("*", f"scored_rows < {SMALL_STAGE_ROWS} AS too_small")


def _find_all_null_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the all-null columns (none for empty input). Only those all null in the first rows get a full scan."""
    sample = rows.select(*columns).take(_NULL_PROBE_ROWS)
    candidates = [
        name
        for name, values in zip(columns, zip(*sample))
        if all(value is None for value in values)
    ]
    counts = (
        rows.selectExpr(*(f"count({name})" for name in candidates)).first()
        if candidates
        else ()
    )
    return [name for name, count in zip(candidates, counts) if not count]


@dataclass(frozen=True)
class TrainingMatrix:
    """Complete feature rows for all cities, with ``row_idx`` and ``segment`` assigned in time order."""

    rows: DataFrame
    features: tuple[str, ...]
    cuts: tuple[int, ...]
    split: Split
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        features: DataFrame,
        split: Split = Split(),
        candidates: Sequence[str] = FEATURES,
    ) -> "TrainingMatrix":
        """Build the matrix, excluding all-null features and then dropping rows with a null target or feature."""
        null_cols = _find_all_null_columns(features, candidates)
        feature_cols = tuple(name for name in candidates if name not in null_cols)
        complete_df = features.where(
            " AND ".join(f"{name} IS NOT NULL" for name in ("target", *feature_cols))
        )
        indexed_df, count = number_all(complete_df, ["ts", "city_id"])
        boundaries = tuple(
            features.sparkSession.sql(
                f"VALUES ({', '.join(split.cuts(f'{count}L'))})"
            ).first()
        )
        return cls(
            indexed_df.selectExpr("*", f"{_segment_index_sql(boundaries)} AS segment"),
            feature_cols,
            boundaries,
            split,
        )

    @property
    def train_rows(self) -> int:
        return self.cuts[-2]

    @property
    def test_rows(self) -> int:
        return self.scored_rows(self.split.test_segment)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(f"row_idx < {self.train_rows}")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(f"row_idx >= {self.train_rows}")

    def scored_rows(self, segment: int) -> int:
        return self.cuts[segment + 1] - self.cuts[segment]

    def usable(self, segments: Sequence[int]) -> list[int]:
        """Return the segments whose stage has both training and evaluation rows."""
        return [
            segment
            for segment in segments
            if self.cuts[segment] and self.scored_rows(segment)
        ]

    def once[Prepared](
        self, key: Hashable, prepare: Callable[[], Prepared]
    ) -> Prepared:
        """Memoize the result of ``prepare`` under ``key``. Concurrent callers for that key block until it is ready."""
        lock, cached = self._prepared.setdefault(key, (threading.Lock(), []))
        with lock:
            if not cached:
                cached.append(prepare())
        return cached[0]

    def fingerprint(self) -> str:
        """Return a fingerprint that depends only on the training rows, features and segment boundaries."""
        checksum = self.train.selectExpr(
            f"bit_xor(xxhash64(row_idx, target, {', '.join(self.features)}))"
        ).first()[0]
        return f"{checksum} over {self.cuts[:-1]}"

    def require_rows(self) -> "TrainingMatrix":
        if not self.train_rows:
            raise EmptyStageError(
                "the feature table has too few complete rows to train on"
            )
        return self

    def labelled(self) -> DataFrame:
        """Return the rows labelled with ``split`` ('train' or 'test') and ``fold`` (null outside the folds)."""
        return self.rows.selectExpr(
            *HOUR_KEY,
            "row_idx",
            f"if(row_idx < {self.train_rows}, 'train', 'test') AS split",
            f"if(segment BETWEEN 1 AND {self.split.folds}, segment, NULL) AS fold",
            "pm25",
            "target",
            *FEATURES,
        )


def approximate_cut_times(rows: DataFrame, split: Split = Split()) -> DataFrame:
    """Return each segment's start time and exact ``row_count``, using approximate quantiles to avoid a sort.

    Splitting on timestamps keeps all rows for the same hour in one segment.
    """
    train_share = 1 - split.test_share
    base_share = train_share * split.first_fit_share
    quantiles = ", ".join(
        f"{base_share + i * (train_share - base_share) / split.folds}D"
        for i in range(split.folds + 1)
    )
    times_df = rows.selectExpr("unix_micros(ts) AS micros")
    quantiles_expr = f"percentile_approx(micros, array({quantiles}), {SKETCH_ACCURACY})"
    min_micros, cutoffs = times_df.selectExpr("min(micros)", quantiles_expr).first()
    segments = []
    if min_micros is not None:
        sizes = dict(
            aggregate(
                times_df,
                [" + ".join(f"int(micros >= {cutoff}L)" for cutoff in cutoffs)],
                "count(*)",
            ).collect()
        )
        segments = [
            {
                "segment": name,
                "from_ts": clock.from_micros(start),
                "row_count": sizes.get(i, 0),
            }
            for i, (name, start) in enumerate(zip(split.names, [min_micros, *cutoffs]))
        ]
    return records_to_df(
        rows.sparkSession,
        segments,
        "segment string, from_ts timestamp, row_count bigint",
    )
