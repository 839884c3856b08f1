"""SQL expression helpers for null handling, physical bounds checks and literals."""

from collections.abc import Iterable, Sequence

from hazecast.settings import PHYSICAL_BOUNDS


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def nan_as_null(value: str) -> str:
    """Convert NaN to null. Apply to every measure before aggregating, since Spark skips null but not NaN."""
    return f"nanvl({value}, NULL)"


def nans_as_nulls(columns: Iterable[str]) -> list[str]:
    """Return expressions that convert NaN to null in each column, preserving column names."""
    return [f"{nan_as_null(name)} AS {name}" for name in columns]


def is_within_bounds(measure: str, value: str | None = None) -> str:
    """Return a predicate that checks a value against the measure's physical bounds. NaN fails the check."""
    low, high = PHYSICAL_BOUNDS[measure]
    value = value or measure
    return f"({value} >= {low}D AND {value} <= {high}D)"


def out_of_bounds_as_null(measure: str) -> str:
    """Convert NaN and out-of-bounds values in the measure's column to null."""
    return (
        f"if({is_within_bounds(measure)}, {measure}, NULL)"
        if measure in PHYSICAL_BOUNDS
        else nan_as_null(measure)
    )


def null_mask(columns: Sequence[str]) -> str:
    """Build a bitmask with bit ``i`` set if column ``i`` is null. Aggregate with ``bit_and`` for all-null columns."""
    return (
        "("
        + " + ".join(
            f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
        )
        + ")"
    )


def strip(text: str) -> str:
    """Remove leading and trailing whitespace; plain ``trim`` removes only spaces."""
    return rf"btrim({text}, ' \t\n\r\u000B\u000C')"
