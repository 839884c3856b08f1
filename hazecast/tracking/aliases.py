"""Champion and challenger aliases for each city's model versions, and the promotion rules that update them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.functions.values import sql_string_list
from hazecast.operators.frames import aggregate, lookup_join
from hazecast.operators.joins import salted_join
from hazecast.settings import PROMOTION_THRESHOLD
from hazecast.tracking.runs import metric_expr, with_run_values

CHAMPION = "champion"
CHALLENGER = "challenger"

# Versions are stored as strings but must sort numerically: '10' comes after '9'.
VERSION_NUMBER = "try_cast(version AS decimal(38, 0))"

REPLAY_BLOCK_VERSIONS = 1024


def get_aliased_versions(
    versions: DataFrame, aliases: Sequence[str] = (CHAMPION,)
) -> DataFrame:
    """Return the registry row with the highest version for each city and alias."""
    rank_expr = f"row_number() OVER (PARTITION BY city_id, alias ORDER BY {VERSION_NUMBER} DESC)"
    aliased_versions = versions.where(f"alias IN ({sql_string_list(aliases)})")
    return (
        aliased_versions.selectExpr("*", f"{rank_expr} AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )


def _rmse_improved_expr(
    challenger_rmse: str, champion_rmse: str, threshold: float
) -> str:
    return f"{challenger_rmse} <= {champion_rmse} * {1 - threshold}D"


def evaluate_promotions(
    versions: DataFrame,
    runs: DataFrame,
    threshold: float = PROMOTION_THRESHOLD,
    version: str | None = None,
) -> DataFrame:
    """Decide per city whether to promote ``version`` (default: the latest).

    Replacing the champion requires a relative reduction in test RMSE of at least ``threshold``.
    """
    version_metrics = with_run_values(versions, runs, rmse=metric_expr("test_rmse"))
    latest_version_expr = f"max(struct({VERSION_NUMBER} AS number, version, rmse))"
    comparison_df = aggregate(
        version_metrics,
        ["city_id"],
        f"{latest_version_expr} FILTER (WHERE {f'version = {sql_string_list([version])}' if version else 'true'}) AS newest",
        f"{latest_version_expr} FILTER (WHERE alias = '{CHAMPION}') AS champion",
    )
    return comparison_df.selectExpr(
        "city_id",
        "newest.version AS new_version",
        "champion.version AS champion_version",
        "newest.rmse AS new_rmse",
        "champion.rmse AS champion_rmse",
        "try_divide(champion.rmse - newest.rmse, champion.rmse) AS improvement",
        f"""CASE WHEN newest.rmse IS NULL THEN 'no_new_metric'
                 WHEN champion IS NULL THEN 'first'
                 WHEN champion.version = newest.version THEN 'already_champion'
                 WHEN champion.rmse IS NULL THEN 'no_champion_metric'
                 WHEN {_rmse_improved_expr("newest.rmse", "champion.rmse", threshold)} THEN 'improved'
                 ELSE 'kept' END AS decision""",
    ).selectExpr("*", "decision IN ('first', 'improved') AS promoted")


def with_updated_aliases(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add ``alias_after``, each version's alias after applying the decisions. A replaced champion becomes challenger."""
    promotions = decisions.where("promoted").select(
        "city_id", "new_version", "champion_version"
    )
    return salted_join(versions, promotions, ["city_id"], "version", "left").selectExpr(
        *versions.columns,
        f"""CASE WHEN version = new_version THEN '{CHAMPION}'
                 WHEN version = champion_version THEN '{CHALLENGER}'
                 WHEN champion_version IS NOT NULL AND alias IN ('{CHAMPION}', '{CHALLENGER}') THEN NULL
                 ELSE alias END AS alias_after""",
    )


def apply_promotions(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the registry with the promotion decisions applied, preserving its schema."""
    columns = (
        "alias_after AS alias" if name == "alias" else name for name in versions.columns
    )
    return with_updated_aliases(versions, decisions).selectExpr(*columns)


def replay_promotions(
    versions: DataFrame, runs: DataFrame, threshold: float = PROMOTION_THRESHOLD
) -> DataFrame:
    """Return the champion and challenger after each version, as if the promotion rule had always applied.

    Each decision depends on the previous one, but only a version that sets a new minimum RMSE can be promoted.
    A running minimum per block of versions finds these few candidates, which are then folded in order per city.
    Each block is joined to its city's list of promotions to derive the aliases after each of its versions.
    """
    version_metrics = with_run_values(
        versions, runs, test_rmse=metric_expr("test_rmse")
    ).selectExpr("city_id", "version", "test_rmse", f"{VERSION_NUMBER} AS number")
    versions_with_block = version_metrics.selectExpr(
        "*", f"number - number % {REPLAY_BLOCK_VERSIONS} AS block"
    )
    running_min_expr = (
        "min(test_rmse) OVER (PARTITION BY city_id, block ORDER BY number)"
    )
    candidates_by_block = aggregate(
        versions_with_block.selectExpr(
            "*", f"test_rmse <= greatest({running_min_expr}, 0) AS contends"
        ),
        ["city_id", "block"],
        "collect_list(if(contends, struct(number, version, test_rmse), NULL)) AS contenders",
    )
    improved_expr = _rmse_improved_expr(
        "next.test_rmse", "try_element_at(crowned, -1).test_rmse", threshold
    )
    promotions = aggregate(
        candidates_by_block,
        ["city_id"],
        "sort_array(flatten(collect_list(contenders))) AS contenders",
        "collect_list(block) AS blocks",
    ).selectExpr(
        "city_id",
        "blocks",
        f"""aggregate(contenders, slice(contenders, 1, 0), (crowned, next) ->
                if(size(crowned) = 0 OR {improved_expr}, concat(crowned, array(next)), crowned)) AS promotions""",
    )
    promotions_by_block = promotions.selectExpr(
        "city_id", "explode(blocks) AS block", "promotions"
    )
    promotion_history_expr = (
        "filter(promotions, promotion -> promotion.number <= number).version"
    )
    return (
        lookup_join(
            versions_with_block, promotions_by_block, ["city_id", "block"], "left"
        )
        .selectExpr("*", f"{promotion_history_expr} AS crowned")
        .selectExpr(
            "city_id",
            "version",
            "test_rmse",
            "try_element_at(crowned, -1) <=> version AS promoted",
            "try_element_at(crowned, -1) AS champion_after",
            "try_element_at(crowned, -2) AS challenger_after",
        )
    )
