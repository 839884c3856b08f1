"""Roll back to the previous champion for cities whose forecasts are drifting."""

from pyspark.sql import DataFrame

from hazecast.operators.frames import aggregate
from hazecast.operators.joins import salted_join
from hazecast.settings import DRIFT_LIMIT
from hazecast.tracking.aliases import CHALLENGER, CHAMPION, VERSION_NUMBER


def evaluate_rollbacks(
    versions: DataFrame, drift: DataFrame, threshold: float = DRIFT_LIMIT
) -> DataFrame:
    """For each city with a champion, decide from its latest day of ``drift`` whether to roll back to the challenger."""
    alias_version_template = f"max_by(version, {VERSION_NUMBER}) FILTER (WHERE alias = '{{0}}') AS {{0}}_before"
    current_aliases = aggregate(
        versions,
        ["city_id"],
        alias_version_template.format(CHAMPION),
        alias_version_template.format(CHALLENGER),
    )
    latest_drift = aggregate(
        drift,
        ["city_id"],
        "max(struct(utc_date, rmse_7d, baseline_rmse, degradation)) AS latest",
    )
    decision_expr = f"""CASE WHEN latest.degradation IS NULL THEN 'unmonitored'
                        WHEN latest.degradation <= {threshold}D THEN 'healthy'
                        WHEN challenger_before IS NULL THEN 'no_challenger'
                        ELSE 'rolled_back' END"""
    return (
        current_aliases.where("champion_before IS NOT NULL")
        .join(latest_drift, "city_id", "left")
        .selectExpr("* EXCEPT (latest)", "latest.*", f"{decision_expr} AS decision")
        .selectExpr(
            "*",
            "if(decision = 'rolled_back', challenger_before, champion_before) AS champion_after",
            "if(decision = 'rolled_back', NULL, challenger_before) AS challenger_after",
        )
    )


def rolled_back(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply rollback decisions, clearing the challenger alias so a rerun cannot restore the drifting model."""
    rollbacks = decisions.where("decision = 'rolled_back'").select(
        "city_id", "champion_after"
    )
    alias_expr = f"""CASE WHEN version = champion_after THEN '{CHAMPION}'
                     WHEN champion_after IS NOT NULL AND alias IN ('{CHAMPION}', '{CHALLENGER}') THEN NULL
                     ELSE alias END AS alias"""
    joined = salted_join(versions, rollbacks, ["city_id"], "version", "left")
    return joined.selectExpr(
        *(alias_expr if name == "alias" else name for name in versions.columns)
    )
