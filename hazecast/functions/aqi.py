"""US EPA air quality index (AQI) for PM2.5: categories and index-to-concentration conversion."""

from hazecast.functions.values import nan_as_null, sql_string_list

UNKNOWN = "Unknown"

# 2012 EPA breakpoints: category, index range and concentration range in ug/m^3. Bounds are inclusive.
BANDS = (
    ("Good", (0, 50), (0.0, 12.0)),
    ("Moderate", (51, 100), (12.1, 35.4)),
    ("Unhealthy for Sensitive Groups", (101, 150), (35.5, 55.4)),
    ("Unhealthy", (151, 200), (55.5, 150.4)),
    ("Very Unhealthy", (201, 300), (150.5, 250.4)),
    ("Hazardous", (301, 500), (250.5, 500.0)),
)
CATEGORIES = tuple(name for name, _, _ in BANDS)

_CLOSED_RANGES = [concentration_range for _, _, concentration_range in BANDS[:-1]]
_TOP_BAND = len(BANDS) - 1


def band_number(pm25: str) -> str:
    """Return the AQI band number for a concentration, or -1 if it is null or NaN.

    The published breakpoints assume one decimal place. Negative values and values between two bands,
    such as 12.05, match no band and default to the highest one.
    """
    cases = " ".join(
        f"WHEN {pm25} >= {low}D AND {pm25} <= {high}D THEN {band}"
        for band, (low, high) in enumerate(_CLOSED_RANGES)
    )
    return f"CASE WHEN {nan_as_null(pm25)} IS NULL THEN -1 {cases} ELSE {_TOP_BAND} END"


def gapless_band_number(pm25: str) -> str:
    """Return the AQI band number using only upper bounds, or -1 for a null, NaN or negative concentration."""
    cases = " ".join(
        f"WHEN {pm25} <= {high}D THEN {band}"
        for band, (_, high) in enumerate(_CLOSED_RANGES)
    )
    return f"CASE WHEN {nan_as_null(pm25)} IS NULL OR {pm25} < 0 THEN -1 {cases} ELSE {_TOP_BAND} END"


def band_name(band: str) -> str:
    return f"get(array({sql_string_list((UNKNOWN, *CATEGORIES))}), {band} + 1)"


def category(pm25: str) -> str:
    """The label stored in the feature table."""
    return band_name(band_number(pm25))


def serving_category(pm25: str) -> str:
    """Return the AQI category for a forecast, mapping negative values to 'Unknown' instead of 'Hazardous'."""
    return f"if({pm25} < 0, '{UNKNOWN}', {category(pm25)})"


def gapless_category(pm25: str) -> str:
    """Return the AQI category using contiguous bands."""
    return band_name(gapless_band_number(pm25))


def index_to_concentration(index: str, close_gaps: bool = False) -> str:
    """Convert an AQI value to a concentration by linear interpolation within its band, rounded to two decimals.

    Values that match no band return null. With ``close_gaps``, values between two bands, such as 50.5,
    are interpolated between the adjacent breakpoints instead.
    """
    breakpoints = [
        point
        for _, index_range, concentration_range in BANDS
        for point in zip(index_range, concentration_range)
    ]
    segments = list(zip(breakpoints, breakpoints[1:]))[:: 1 if close_gaps else 2]
    cases = " ".join(
        f"WHEN {index} >= {x0} AND {index} <= {x1} THEN ({y1}D - {y0}D) / {x1 - x0} * ({index} - {x0}) + {y0}D"
        for (x0, y0), (x1, y1) in segments
    )
    return f"round(CASE {cases} END, 2)"
