"""Date-range partitioning and pushdown filters, so that jobs read only the periods and cities they need."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from hazecast.functions import clock

# Feeds send placeholder timestamps such as year 1. Out-of-range rows are clamped into the first or last period.
_MIN_DATE = "1900-01-01"
_MAX_DATE = "2200-01-01"

# Maximum number of cities in an IN list before falling back to a range filter.
LISTED_CITIES = 1000


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitioning of a timestamp or date column into periods of ``days`` days, each identified by its start date."""

    column: str
    days: int
    is_date: bool = False

    @property
    def start(self) -> str:
        """SQL expression for the start date of a row's period."""
        date_sql = self.column if self.is_date else clock.utc_date(self.column)
        date_sql = (
            f"least(greatest({date_sql}, DATE '{_MIN_DATE}'), DATE '{_MAX_DATE}')"
        )
        return f"date_sub({date_sql}, pmod(unix_date({date_sql}), {self.days}))"

    def of(self, rows: DataFrame) -> set[date]:
        """Collect the distinct period start dates in ``rows``. The date range bounds the size of the result."""
        return {start for (start,) in rows.selectExpr(self.start).distinct().collect()}

    def among(self, period_starts: Collection[date | str]) -> str:
        """Build a predicate matching rows in the given periods. It compares the raw column to allow Parquet pushdown."""
        date_ranges: list[list[date]] = []
        for start in sorted(date.fromisoformat(str(start)) for start in period_starts):
            if not date_ranges or date_ranges[-1][1] < start:
                date_ranges.append([start, start])
            date_ranges[-1][1] = start + timedelta(days=self.days)
        return f"({' OR '.join(self._between(*date_range) for date_range in date_ranges) or 'false'})"

    def _between(self, first: date, end: date) -> str:
        to_literal = "DATE '{}'".format if self.is_date else clock.instant
        lower = (
            f"{self.column} >= {to_literal(first)}"
            if str(first) > _MIN_DATE
            else "true"
        )
        upper = (
            f"{self.column} < {to_literal(end)}" if str(end) <= _MAX_DATE else "true"
        )
        return f"({lower} AND {upper})"

    def shifted(self, period_starts: Collection[date], steps: int) -> set[date]:
        return {start + timedelta(days=steps * self.days) for start in period_starts}


def build_city_filter(rows: DataFrame) -> str:
    """Build a predicate matching at least the cities in ``rows``. Unlike a join, it is pushed through a merge to the scans."""
    city_ids = [
        city_id
        for (city_id,) in rows.select("city_id").distinct().take(LISTED_CITIES + 1)
    ]
    if len(city_ids) > LISTED_CITIES:
        return "city_id BETWEEN {}L AND {}L".format(
            *rows.selectExpr("min(city_id)", "max(city_id)").first()
        )
    return (
        f"city_id IN ({', '.join(f'{city_id}L' for city_id in sorted(city_ids))})"
        if city_ids
        else "false"
    )
