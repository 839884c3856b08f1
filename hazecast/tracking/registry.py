"""Built-in registry of runs, saved models and model versions, stored as three tables in one directory.

A global model (trained on all cities) is also saved there as a Spark ML pipeline, which is loaded for serving.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.errors import ModelNotFoundError
from hazecast.functions.values import sql_string_list
from hazecast.models.forecaster import STORED_MODEL_FIELDS, Forecaster
from hazecast.models.intervals import ErrorBand
from hazecast.models.pipeline import ScoringPipeline
from hazecast.operators.frames import aggregate, records_to_df
from hazecast.settings import PROMOTION_THRESHOLD
from hazecast.storage import files
from hazecast.storage.table import Table
from hazecast.tracking.aliases import (
    CHALLENGER,
    CHAMPION,
    VERSION_NUMBER,
    get_aliased_versions,
    apply_promotions,
    evaluate_promotions,
)

# Sentinel city_id for a global model, which is trained on all cities.
ALL_CITIES = -1

_BAND_FILE = "error_band.json"
_PIPELINE_FILE = "pipeline.json"
_MODEL_KEY_FIELDS = "run_id string, city_id bigint"
_VERSION_SCHEMA = (
    "city_id bigint, version string, run_id string, alias string, created_at timestamp"
)


def new_run_id() -> str:
    return uuid.uuid4().hex


def new_session_id() -> int:
    return uuid.uuid4().int >> 65


@dataclass(frozen=True)
class Run:
    """One row of the run log. Runs from the same training, comparison or tuning job share a ``session_id``."""

    experiment: str
    run_name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    status: str = "FINISHED"
    seq: int = 0
    city_id: int = ALL_CITIES
    run_id: str = field(default_factory=new_run_id)
    session_id: int = field(default_factory=new_session_id)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def as_record(self) -> dict:
        return vars(self) | {
            "params": [
                {"name": name, "value": str(value)}
                for name, value in self.params.items()
            ],
            "metrics": [
                {"name": name, "value": value} for name, value in self.metrics.items()
            ],
        }


@dataclass(frozen=True)
class ServedModel:
    """A global model version and its scorer: the pipeline, or the array-based model if no pipeline was saved."""

    version: str
    scorer: ScoringPipeline | Forecaster


class Registry:
    """Model registry with idempotent writes: existing run IDs are skipped, so reruns add no duplicates.

    The seeds point to an existing run log and model version table to initialize from; they are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_seed: str | None = None,
        version_seed: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.runs = Table(
            spark, f"{folder}/runs", schemas.TABLES["training_runs"], seed=run_seed
        )
        self.models = Table(
            spark, f"{folder}/models", f"{_MODEL_KEY_FIELDS}, {STORED_MODEL_FIELDS}"
        )
        self.versions = Table(
            spark, f"{folder}/model_versions", _VERSION_SCHEMA, seed=version_seed
        )

    def report_path(self, run_id: str, name: str) -> str:
        return f"{self.folder}/reports/{run_id}/{name}"

    def record(self, runs: Iterable[Run] | DataFrame) -> None:
        if not isinstance(runs, DataFrame):
            runs = records_to_df(
                self.spark, [run.as_record() for run in runs], self.runs.schema
            ).coalesce(1)
        self.runs.append(_filter_new_runs(runs, self.runs.read()))

    def save(self, run_id: str, model: Forecaster) -> None:
        """Save a global model."""
        record = {"run_id": run_id, "city_id": ALL_CITIES, **model.as_record()}
        self.save_all(records_to_df(self.spark, [record], self.models.schema))

    def save_pipeline(self, run_id: str, pipeline: ScoringPipeline) -> None:
        """Save a run's pipeline to a new directory, writing its pointer file last so partial saves are never read."""
        if not files.exists(
            self.spark, pointer_path := self.report_path(run_id, _PIPELINE_FILE)
        ):
            folder = f"pipelines/{uuid.uuid4().hex}"
            pipeline.save(f"{self.folder}/{folder}")
            files.write_json_atomic(
                self.spark,
                pointer_path,
                {"folder": folder, "features": pipeline.features},
            )

    def save_all(self, models: DataFrame) -> None:
        self.models.append(_filter_new_runs(models, self.models.read()))

    def register(self, run_id: str) -> str:
        """Register a saved global model as the next version and return that version."""
        self.register_all(
            records_to_df(
                self.spark,
                [{"run_id": run_id, "city_id": ALL_CITIES}],
                _MODEL_KEY_FIELDS,
            )
        )
        return (
            self.versions.read()
            .where(f"run_id = {sql_string_list([run_id])}")
            .first()
            .version
        )

    def register_all(self, models: DataFrame) -> None:
        """Register each row's ``run_id`` as the next version for its ``city_id``."""
        existing_versions = self.versions.read()
        latest_versions = aggregate(
            existing_versions, ["city_id"], f"max({VERSION_NUMBER}) AS latest"
        )
        self.versions.append(
            _filter_new_runs(models.select("run_id", "city_id"), existing_versions)
            .join(latest_versions, "city_id", "left")
            .selectExpr(
                "*",
                "string(coalesce(latest, 0) + 1) AS version",
                "string(NULL) AS alias",
                "current_timestamp() AS created_at",
            )
        )

    def promote(
        self, threshold: float = PROMOTION_THRESHOLD, cities: DataFrame | None = None
    ) -> DataFrame:
        """Apply and return promotion decisions for each city's latest version, optionally limited to ``cities``."""
        versions = self.versions.read()
        selected_versions = (
            versions
            if cities is None
            else versions.join(cities.select("city_id"), "city_id", "left_semi")
        )
        decisions = evaluate_promotions(selected_versions, self.runs.read(), threshold)
        self.versions.overwrite(apply_promotions(versions, decisions))
        return decisions

    def challenge(self, version: str, threshold: float = PROMOTION_THRESHOLD) -> dict:
        """Evaluate a global model version against the champion; return the decision and the resulting aliases.

        The decision is committed with the alias updates. Repeated calls return it without changing anything.
        """
        note_key = f"challenge of version {version}"
        if outcome := self.versions.version().notes.get(note_key):
            return outcome
        versions = self.versions.read()
        is_global = f"city_id = {ALL_CITIES}"
        decisions = evaluate_promotions(
            versions.where(is_global), self.runs.read(), threshold, version
        )
        outcome = decisions.first().asDict()
        updated_versions = apply_promotions(
            versions, records_to_df(self.spark, [outcome], decisions.schema)
        )
        version_by_alias = dict(
            get_aliased_versions(
                updated_versions.where(is_global), (CHAMPION, CHALLENGER)
            )
            .select("alias", "version")
            .collect()
        )
        outcome |= {
            f"{alias}_after": version_by_alias.get(alias)
            for alias in (CHAMPION, CHALLENGER)
        }
        self.versions.overwrite(updated_versions, {note_key: outcome})
        return outcome

    def set_alias(self, alias: str, version: str, city_id: int = ALL_CITIES) -> None:
        """Manually reassign an alias, for example to roll back to the challenger."""
        versions = self.versions.read()
        is_target = f"city_id = {city_id} AND version = {sql_string_list([version])}"
        if versions.where(is_target).isEmpty():
            raise ModelNotFoundError(f"city {city_id} has no model version {version}")
        alias_expr = f"""CASE WHEN {is_target} THEN {sql_string_list([alias])}
                         WHEN city_id = {city_id} THEN nullif(alias, {sql_string_list([alias])}) ELSE alias END"""
        self.versions.overwrite(
            versions.selectExpr("* EXCEPT (alias)", f"{alias_expr} AS alias")
        )

    def holders(self, alias: str = CHAMPION) -> DataFrame:
        """Return each city's saved model with the given alias, along with its ``version``."""
        aliased_versions = get_aliased_versions(self.versions.read(), [alias]).select(
            "city_id", "run_id", "version"
        )
        return self.models.read().join(aliased_versions, ["city_id", "run_id"])

    def holder(self, alias: str = CHAMPION, city_id: int = ALL_CITIES) -> pa.Table:
        """Return a single city's row of :meth:`holders` as an Arrow table."""
        stored_model = self.holders(alias).where(f"city_id = {city_id}").toArrow()
        if not stored_model.num_rows:
            raise ModelNotFoundError(
                f"no version in {self.folder} holds the alias {alias!r}; train and promote one"
            )
        return stored_model

    def load(self, alias: str = CHAMPION, city_id: int = ALL_CITIES) -> Forecaster:
        return Forecaster.from_arrow(self.holder(alias, city_id))

    def load_served(
        self, alias: str = CHAMPION, cached_model: ServedModel | None = None
    ) -> ServedModel:
        """Load the global model the alias currently points to, reusing ``cached_model`` if its version matches."""
        stored_model = self.holder(alias)
        version = stored_model["version"][0].as_py()
        pointer_path = self.report_path(
            stored_model["run_id"][0].as_py(), _PIPELINE_FILE
        )
        if cached_model and cached_model.version == version:
            return cached_model
        if not files.exists(self.spark, pointer_path):
            return ServedModel(version, Forecaster.from_arrow(stored_model))
        folder = files.read_json(self.spark, pointer_path)["folder"]
        return ServedModel(version, ScoringPipeline.load(f"{self.folder}/{folder}"))

    def save_band(self, run_id: str, band: ErrorBand) -> None:
        files.write_json_atomic(
            self.spark, self.report_path(run_id, _BAND_FILE), asdict(band)
        )

    def load_band(self, alias: str = CHAMPION) -> ErrorBand:
        run_id = self.holder(alias)["run_id"][0].as_py()
        return ErrorBand(
            **files.read_json(self.spark, self.report_path(run_id, _BAND_FILE))
        )


def _filter_new_runs(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return df.join(existing_df.select("run_id"), "run_id", "left_anti")
