"""Trailing statistics over dense, irregular readings in linear time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.operators.frames import aggregate, union_all


def trailing_stats(
    readings: DataFrame, keys: Sequence[str], hours: int, blocks: int = 8
) -> DataFrame:
    """Statistics of ``value`` over the ``hours`` before each distinct ``ts`` of a series, that instant excluded.

    Gives ``reading_count``, ``roll_mean``, ``roll_std`` (sample; 0 for one reading) and ``roll_max``.

    A sliding frame is re-aggregated for every row, which is quadratic in the readings per window. Instead
    the window is cut into ``blocks`` blocks of time. It then consists of the end of an old block, some whole
    blocks and the start of the current one: two running aggregates, within a partition that holds the
    distinct instants of just two blocks.
    """
    window = hours * clock.HOUR_MICROS
    if window % blocks or blocks < 2:
        raise ValueError(f"{hours} hours cannot be cut into {blocks} equal blocks")
    length = window // blocks
    instants = aggregate(
        readings,
        [*keys, "unix_micros(ts) AS micros"],
        "count(*) AS n",
        "avg(value) AS mean",
        "var_pop(value) * count(*) AS scatter",
        "min(value) AS low",
        "max(value) AS high",
    ).selectExpr(
        "* EXCEPT (micros)",
        f"(micros - pmod(micros, {length})) DIV {length} AS block",
        f"pmod(micros, {length}) AS at",
    )
    moments = ("n", "mean", "scatter", "low", "high")
    edges = instants.selectExpr(
        *keys,
        *moments,
        "at",
        f"inline(array(struct(block, 'current' AS role), struct(block + {blocks} AS block, 'old' AS role)))",
    )
    whole_blocks = _block_moments(instants, keys).selectExpr(
        *keys,
        *moments,
        "-1L AS at",
        f"explode(sequence(block + 1, block + {blocks - 1})) AS block",
        "'whole' AS role",
    )
    partition = f"PARTITION BY {', '.join(keys)}, block"
    earlier = f"OVER ({partition} ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later = f"OVER ({partition} ORDER BY at DESC RANGE UNBOUNDED PRECEDING)"

    def both_parts(function: str, value: str) -> tuple[str, str]:
        return (
            f"{function}(if(role = 'old', NULL, {value})) {earlier}",
            f"{function}(if(role = 'old', {value}, NULL)) {later}",
        )

    def total(value: str) -> str:
        return " + ".join(f"coalesce({part}, 0)" for part in both_parts("sum", value))

    # Squares are summed about a nearby value, so that the deviation of near-equal readings stays exact.
    sums = (
        union_all([edges, whole_blocks])
        .selectExpr("*", f"first(mean) OVER ({partition} ORDER BY at) AS origin")
        .selectExpr(
            *keys,
            "role",
            "origin",
            f"timestamp_micros(block * {length} + at) AS ts",
            f"{total('n')} AS reading_count",
            f"{total('n * (mean - origin)')} AS shift",
            f"{total('scatter + n * (mean - origin) * (mean - origin)')} AS squares",
            f"least({', '.join(both_parts('min', 'low'))}) AS roll_min",
            f"greatest({', '.join(both_parts('max', 'high'))}) AS roll_max",
        )
    )
    variance = (
        "greatest(squares - shift * shift / reading_count, 0) / (reading_count - 1)"
    )
    return sums.where("role = 'current'").selectExpr(
        *keys,
        "ts",
        "reading_count",
        "origin + try_divide(shift, reading_count) AS roll_mean",
        f"CASE WHEN roll_min = roll_max THEN 0D WHEN reading_count > 1 THEN sqrt({variance}) END AS roll_std",
        "roll_max",
    )


def _block_moments(instants: DataFrame, keys: Sequence[str]) -> DataFrame:
    block = f"OVER (PARTITION BY {', '.join(keys)}, block)"
    centred = instants.selectExpr(
        "*", f"sum(n * mean) {block} / sum(n) {block} AS centre"
    )
    return aggregate(
        centred,
        [*keys, "block"],
        "sum(scatter + n * (mean - centre) * (mean - centre)) AS scatter",
        "sum(n) AS n",
        "max(centre) AS mean",
        "min(low) AS low",
        "max(high) AS high",
    )
