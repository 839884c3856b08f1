"""Read and write the hourly history as CSV files whose columns depend on which sources returned data."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import MissingInputError
from hazecast.functions import clock
from hazecast.functions.values import nan_as_null, null_mask, strip, nans_as_nulls
from hazecast.operators.frames import aggregate, evaluate_once_sql, union_all
from hazecast.operators.joins import salted_join
from hazecast.settings import HOUR_KEY, MEASURES
from hazecast.storage import files
from hazecast.storage.scratch import materialize

FILE_ROWS = 1_000_000

_KEY_COLUMNS = ("city_id", "timestamp")
_TIME_PATTERN = clock.DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d"


def write_master_csv(
    master: DataFrame, folder: str, file_rows: int = FILE_ROWS
) -> None:
    """Export the master table to a new folder, omitting each city's all-null measure columns.

    Cities with the same layout (set of columns) share files of about ``file_rows`` rows. All layouts are
    written in one pass, as preformatted lines with the header sorted to the top of each file.
    """
    df = master.selectExpr(*HOUR_KEY, *nans_as_nulls(MEASURES))
    city_layouts = aggregate(
        df,
        ["city_id"],
        f"bit_and({null_mask(MEASURES)}) AS layout",
        "count(*) AS row_count",
    )
    layouts = aggregate(
        city_layouts, ["layout"], f"ceil(sum(row_count) / {file_rows}) AS parts"
    )

    def format_line_sql(*cells: str) -> str:
        measures = (
            f"if(getbit(layout, {bit}) = 0, {cell}, NULL)"
            for bit, cell in enumerate(cells[2:])
        )
        return f"concat_ws(',', {', '.join([*cells[:2], *measures])}) AS value"

    headers = layouts.selectExpr(
        "layout",
        "explode(sequence(0L, parts - 1)) AS part",
        "false AS is_data",
        format_line_sql(*(f"'{name}'" for name in (*_KEY_COLUMNS, *MEASURES))),
    )
    timestamp_sql = f"concat({clock.utc_date('ts')}, ' ', lpad({clock.hour_of_day('ts')}, 2, '0'), ':00:00+00:00')"
    lines = salted_join(
        df, salted_join(city_layouts, layouts, ["layout"], "city_id"), ["city_id"], "ts"
    ).selectExpr(
        "layout",
        "pmod(xxhash64(city_id, ts), parts) AS part",
        "true AS is_data",
        format_line_sql(
            "city_id",
            timestamp_sql,
            *(f"coalesce(string({name}), '')" for name in MEASURES),
        ),
    )
    partition_columns = ("layout", "part")
    sorted_lines = (
        union_all([headers, lines])
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "is_data")
    )
    sorted_lines.drop("is_data").write.partitionBy(*partition_columns).csv(
        folder, sep="\t"
    )


def read_master_csv(
    spark: SparkSession, folder: str, city_id: int | None = None
) -> DataFrame:
    """Recursively read ``folder`` into the master schema, resolving columns from each file's own header.

    Empty cells and missing columns are null, and ``file_measures`` counts the measure columns in the row's source
    file. Column names and cells may be quoted. The read fails if a file is missing a key column, a line has an
    invalid key, or a measure is neither empty nor numeric.
    If ``city_id`` is given, all rows are assigned to that city and the files need no ``city_id`` column.
    """
    files.require_path(spark, folder, "master CSV folder")
    lines = spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start = 0 AS in_first_split",
        "value AS line",
    )
    headers = materialize(_extract_headers(lines), "csv-headers")
    num_columns = headers.selectExpr("max(size(split(header, ',')))").first()[0] or 1
    headers = _with_column_positions(headers, num_columns)
    for name in _KEY_COLUMNS if city_id is None else ["timestamp"]:
        invalid_header = headers.where(f"{name}_at < 0").select("file").first()
        if invalid_header:
            raise MissingInputError(f"{invalid_header.file} has no {name} column")
    parsed_lines = (
        salted_join(
            lines.selectExpr("xxhash64(file) AS file_key", "line"),
            headers.drop("file"),
            ["file_key"],
            "line",
        )
        .where(r"line != header AND line RLIKE r'\S'")
        .selectExpr("*", evaluate_once_sql(cells=_split_cells_sql("line", num_columns)))
    )

    city_id_sql = (
        _require_value_sql("city_id", "try_cast(get(cells, city_id_at) AS bigint)")
        if city_id is None
        else f"{city_id}L"
    )
    return parsed_lines.selectExpr(
        f"{city_id_sql} AS city_id",
        f"{_require_value_sql('timestamp', clock.parse_instant('trim(get(cells, timestamp_at))', _TIME_PATTERN))} AS ts",
        *(f"{nan_as_null(_parse_number_sql(name))} AS {name}" for name in MEASURES),
        f"{' + '.join(f'int({name}_at >= 0)' for name in MEASURES)} AS file_measures",
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    first_split = lines.where("in_first_split").selectExpr(
        "file", "line", "monotonically_increasing_id() AS line_number"
    )
    return aggregate(first_split, ["file"], "min_by(line, line_number) AS header")


def _with_column_positions(headers: DataFrame, num_columns: int) -> DataFrame:
    """Add the zero-based header index of each known column, or -1 if it is missing."""
    names_sql = f"transform({_split_cells_sql('header', num_columns)}, name -> lower({strip('name')}))"
    return headers.selectExpr("*", evaluate_once_sql(names=names_sql)).selectExpr(
        "* EXCEPT (names)",
        "xxhash64(file) AS file_key",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in (*_KEY_COLUMNS, *MEASURES)
        ),
    )


def _split_cells_sql(line: str, num_columns: int) -> str:
    """Build SQL extracting at least a line's first ``num_columns`` cells. Lines without quotes skip the CSV parser."""
    fields = [f"c{index}" for index in range(num_columns)]
    struct_sql = f"""from_csv({line}, '{", ".join(f"{name} string" for name in fields)}', map('escape', '"'))"""
    array_sql = f"transform(array({struct_sql}), parsed -> array({', '.join(f'parsed.{name}' for name in fields)}))[0]"
    return f"""if(contains({line}, '"'), {array_sql}, split({line}, ','))"""


def _require_value_sql(name: str, value_sql: str) -> str:
    return f"coalesce({value_sql}, raise_error(concat('no valid {name} in master CSV line: ', line)))"


def _parse_number_sql(name: str) -> str:
    cell = f"get(cells, {name}_at)"
    return f"if(trim({cell}) != '', {_require_value_sql(name, f'try_cast({cell} AS double)')}, NULL)"
