"""Remove boilerplate lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from hazecast.llm.columns import sql_let, restore_columns, stash_columns, text_column
from hazecast.operators.frames import aggregate, evaluate_once_sql
from hazecast.operators.joins import salted_join
from hazecast.storage.scratch import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_LINES = r"split(text, '\n')"
_LINE_KEY = r"xxhash64(btrim(line, ' \t\r\u000B\u000C'))"


def drop_boilerplate_lines(
    docs: DataFrame,
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = MIN_PAGES,
    host: str = "source",
    text: str = "text",
    count_copies: bool = True,
) -> DataFrame:
    """Return each row's ``text`` without its host's boilerplate, plus ``n_lines`` (before removal) and ``n_dropped``.

    A line is boilerplate if it appears on strictly more than ``ratio`` of the host's pages and on at least
    ``least_pages`` pages, which protects small hosts. Lines are compared after trimming whitespace and are counted
    once per page. Every occurrence of a boilerplate line on that host is removed. Blank lines are kept.

    Every row counts as a page, including duplicates and rows with null text, which stays null. Rows with a null host
    are grouped as one host. Empty input returns no rows, and input columns named like an output are overwritten.
    If ``count_copies`` is False, identical texts on a host count as one page, so that a duplicated article is not
    classified as boilerplate.

    Only line hashes are aggregated. Regardless of its page count, a host has fewer boilerplate lines than its mean
    lines per page divided by ``ratio``. Their hashes are collected into one sorted array per host, and each line is
    looked up by binary search. The texts are shuffled only if these arrays are too large in total to broadcast.
    """
    pages = stash_columns(
        docs, host=xxhash64(text_column(host)), text=text_column(text)
    )
    keys_sql = f"array_remove(array_distinct(transform({_LINES}, line -> {_LINE_KEY})), xxhash64(''))"
    count_sql = "count(*)" if count_copies else "count(DISTINCT page)"
    hashed = pages.withColumn("page", xxhash64("text"))
    lines = hashed.selectExpr("host", "page", f"explode({keys_sql}) AS key")
    line_counts = aggregate(lines, ["host", "key"], f"{count_sql} AS holders")
    host_totals = aggregate(hashed, ["host"], f"{count_sql} AS pages")
    frequent = salted_join(
        line_counts.where(f"holders >= {least_pages}"),
        host_totals,
        ["host"],
        "key",
        "left",
    )
    host_keys = aggregate(
        frequent.where(f"holders / pages > {ratio}D"),
        ["host"],
        "sort_array(collect_list(key)) AS keys",
    )
    strides_sql = "transform(sequence(int(log2(size(keys))) + 1, 0), bit -> shiftleft(1, bit)) AS strides"
    boilerplate_by_host = materialize(
        host_keys.selectExpr("*", strides_sql), "boilerplate"
    )

    search_sql = "aggregate(strides, -1, (at, stride) -> IF(get(keys, at + stride) <= key, at + stride, at))"
    keep_sql = sql_let("key", _LINE_KEY, f"NOT get(keys, {search_sql}) <=> key")
    cleaned = (
        salted_join(pages, boilerplate_by_host, ["host"], "text", "left")
        .selectExpr("* EXCEPT (text)", evaluate_once_sql(lines=_LINES))
        .selectExpr(
            "*",
            evaluate_once_sql(
                staying=f"IF(keys IS NULL, lines, filter(lines, line -> {keep_sql}))"
            ),
        )
        .selectExpr(
            "*",
            r"array_join(staying, '\n') AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(staying), 0)) AS n_dropped",
        )
    )
    return restore_columns(cleaned, docs, "text", "n_lines", "n_dropped")
