"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.errors import HazecastError
from hazecast.functions.clock import as_utc
from hazecast.history import summaries
from hazecast.history.master import UpsertMode, master_table
from hazecast.jobs import (
    city_experiments,
    experiments,
    ingest,
    prepare,
    pull,
    retrain,
    serve,
    train,
)
from hazecast.jobs.service import Service
from hazecast.models.changepoints import ChangeSettings, trend_changes
from hazecast.models.city_search import CITY_SEARCH
from hazecast.models.intervals import COVERAGE
from hazecast.models.search import CONCURRENT_TRIALS, SHORT_SEARCH, SearchPlan
from hazecast.models.trees import TreeSettings
from hazecast.plans.catalog import QUERIES
from hazecast.session import build_session
from hazecast.settings import (
    BACKFILL_DAYS,
    DRIFT_LIMIT,
    LOOKBACK_DAYS,
    PROMOTION_THRESHOLD,
)
from hazecast.sources.inputs import read_input
from hazecast.sources.landing import READERS
from hazecast.sources.master_csv import write_master_csv
from hazecast.storage import files
from hazecast.storage.table import compact_table, read_table, write_table
from hazecast.streaming import wiring
from hazecast.streaming.closed_hours import CLOSING_DELAY_HOURS
from hazecast.streaming.feed import Feed, StreamJob
from hazecast.streaming.settlement import MAX_WAIT_HOURS
from hazecast.tracking.registry import Registry

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, argparse.Namespace], object]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, tuple[Option, ...]]] = {}


def _option(name: str, description: str, **kwargs) -> Option:
    return name, {"help": description, **kwargs}


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


_DATA = _option("data", "folder of the input tables")
_FEATURES = _option("features", "the feature table")
_REGISTRY = _option("registry", "folder of the run log and model registry")
_OUTPUT = _option("output", "table to write")
_OPTIONAL_OUTPUT = _option("--output", "table to write the result to")
_MASTER = _option("master", "the master table")
_SEED = _option(
    "--seed", "Parquet data that the table starts from; it is never changed"
)
_MODE = _option(
    "--mode",
    "replace whole rows or single values",
    type=UpsertMode,
    choices=UpsertMode,
    default="row",
)
_TIME = _option("--time", "ISO time, UTC if it has no zone (default: now)", type=as_utc)
_SETTINGS = _option(
    "--settings", "file of tree settings, such as the one that tune saves"
)
_SKIP_FOLDS = _option("--skip-folds", "fit the final model only", action="store_true")
_VERSIONS = _option("versions", "the table of model versions")
_WORKSPACE = _option(
    "workspace", "folder of the master, the registry and the logs of runs and forecasts"
)
_PER_CITY = _option("--per-city", "use each city's own model", action="store_true")
_THRESHOLD = _option(
    "--threshold", "required gain in test RMSE", type=float, default=PROMOTION_THRESHOLD
)
_DRIFT_LIMIT = _option(
    "--limit", "tolerated rise of the error", type=float, default=DRIFT_LIMIT
)
_CONFIG = _option("--config", "file of models, settings and split")
_MODEL_FILTER = _option(
    "--model", "run only this model; may be repeated", action="append", default=[]
)
_SEARCH_NAME = _option("--name", "name under which a stopped search is resumed")
_SUMMARIES = _option("summaries", "the table of monthly summaries")
_ARCHIVE = _option("archive", "folder of the archived pages")
_STREAMING_OPTIONS = (
    _DATA,
    _option("workspace", "folder of the job's tables and checkpoint"),
    _option("--files-per-batch", "most files of a feed in one micro-batch", type=int),
    _option("--interval", "keep running at this interval, such as '5 minutes'"),
)


def _load_tree_settings(spark: SparkSession, args: argparse.Namespace) -> TreeSettings:
    return TreeSettings.from_saved(
        experiments.read_config(spark, args.settings) if args.settings else {}
    )


def _read_master(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.master, schemas.HOURLY_SCHEMA, "master table")


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _run_streaming_job(
    job: StreamJob, args: argparse.Namespace, *source_dirs: str
) -> DataFrame:
    checkpoint = f"{args.workspace}/checkpoint"
    job.follow(
        *(
            Feed(path, checkpoint, args.files_per_batch, args.interval)
            for path in source_dirs
        )
    ).awaitTermination()
    return job.read()


@_command(
    "query",
    _option("name", "one of: %(choices)s", choices=QUERIES, metavar="name"),
    _DATA,
    _OPTIONAL_OUTPUT,
)
def _query(spark, args):
    """Run a named query."""
    result = QUERIES[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result


@_command(
    "ingest",
    _DATA,
    _MASTER,
    _SEED,
    _TIME,
    _MODE,
    _option("--days", "lookback", type=int, default=LOOKBACK_DAYS),
)
def _ingest(spark, args):
    """Merge recent rows from the feeds and upsert them into the master table."""
    master = master_table(spark, args.master, args.seed)
    return ingest.run_ingest(
        args.data, master, args.time or datetime.now(UTC), args.days, args.mode
    )


@_command(
    "backfill",
    _DATA,
    _MASTER,
    _SEED,
    _TIME,
    _MODE,
    _option("--days", "window", type=int, default=BACKFILL_DAYS),
)
def _backfill(spark, args):
    """Backfill the master table from the hourly feeds."""
    master = master_table(spark, args.master, args.seed)
    return ingest.run_backfill(
        args.data, master, args.time or datetime.now(UTC), args.days, args.mode
    )


@_command(
    "catch-up",
    _DATA,
    _MASTER,
    _option("run_log", "table of the finished runs"),
    _option("first", "date of the first missed run", type=date.fromisoformat),
    _option("last", "date of the last missed run", type=date.fromisoformat),
    _SEED,
)
def _catch_up(spark, args):
    """Run missed weekly ingests in date order."""
    master = master_table(spark, args.master, args.seed)
    return ingest.run_catch_up(args.data, master, args.run_log, args.first, args.last)


@_command(
    "upsert", _option("batches", "table of waiting hourly rows"), _MASTER, _SEED, _MODE
)
def _upsert(spark, args):
    """Upsert pending hourly batches into the master table."""
    batches = read_table(
        spark, args.batches, schemas.TABLES["hourly_batches"], "batch table"
    )
    ingest.run_batch_upsert(
        batches, master_table(spark, args.master, args.seed), args.mode
    )


@_command("compact", _option("table", "the master, or a table that a stream keeps"))
def _compact(spark, args):
    """Compact upserted rows into a table's base files so that reads need no merge."""
    compact_table(spark, args.table)


@_command(
    "load-pages",
    _option("landing", "folder of JSON pages"),
    _OUTPUT,
    _option("quarantine", "unusable records"),
)
def _load_pages(spark, args):
    """Flatten sensor feed pages from the landing directory."""
    return (
        ingest.run_page_load(spark, args.landing, args.output, args.quarantine)
        .groupBy("status")
        .count()
    )


@_command("archive-pages", _option("landing", "folder of JSON pages"), _ARCHIVE)
def _archive_pages(spark, args):
    """Archive landed pages by sensor and time to support per-sensor reads."""
    pull.run_page_archiving(spark, args.landing, args.archive)


@_command(
    "pull",
    _ARCHIVE,
    _option(
        "selection",
        "table of the sensors to pull, as the query sensor_selection writes it",
    ),
    _OUTPUT,
    _TIME,
    _option("--days", "days before that time", type=float, default=LOOKBACK_DAYS),
)
def _pull(spark, args):
    """Extract readings for the selected sensors and time range, scanning only their pages."""
    schema = "city_id bigint, station_id bigint, sensor_id bigint, pollutant string"
    selection = read_table(spark, args.selection, schema, "selection of sensors")
    end_time = args.time or datetime.now(UTC)
    result = pull.run_sensor_pull(
        args.archive, selection, end_time - timedelta(days=args.days), end_time
    )
    return write_table(result.readings, args.output)


@_command(
    "summarise",
    _MASTER,
    _SUMMARIES,
    _option("--since", "first month to replace, as YYYY-MM", type=_parse_month),
)
def _summarise(spark, args):
    """Write or refresh mergeable monthly summaries per city and measure."""
    summaries.refresh_summaries(
        summaries.summary_table(spark, args.summaries),
        _read_master(spark, args),
        args.since,
    )


@_command(
    "fences",
    _SUMMARIES,
    _option("first", "YYYY-MM", type=_parse_month),
    _option("last", "YYYY-MM", type=_parse_month),
    _OPTIONAL_OUTPUT,
)
def _fences(spark, args):
    """Compute quartiles and outlier fences for a range of months using only the summaries."""
    files.require_path(spark, args.summaries, "table of summaries")
    fences = summaries.compute_range_fences(
        summaries.summary_table(spark, args.summaries).read(), args.first, args.last
    )
    return (write_table(fences, args.output) if args.output else fences).orderBy(
        "city_id", "measure"
    )


@_command(
    "land",
    _option("table", "the raw table", choices=READERS),
    _option("folder", "downloaded files"),
    _OUTPUT,
)
def _land(spark, args):
    """Load downloaded JSON or CSV files into a raw table."""
    return write_table(READERS[args.table](spark, args.folder), args.output)


@_command(
    "import-csv",
    _option("folder", "folder of master CSV files"),
    _OUTPUT,
    _option("--city", "id of the city, for files without a city_id column", type=int),
)
def _import_csv(spark, args):
    """Import master CSV files with differing schemas."""
    return ingest.run_csv_import(spark, args.folder, args.output, args.city)


@_command("export-csv", _MASTER, _option("folder", "new folder for the CSV files"))
def _export_csv(spark, args):
    """Export the master table as CSV files."""
    write_master_csv(_read_master(spark, args), args.folder)


@_command("clean", _MASTER, _OUTPUT)
def _clean(spark, args):
    """Write the cleaned history."""
    prepare.run_cleaning(spark, args.master, args.output)


@_command(
    "features",
    _option("cleaned", "the cleaned table, or the master with --clean-first"),
    _OUTPUT,
    _option(
        "--variant",
        "layout of the table",
        choices=prepare.FEATURE_VARIANTS,
        default="leak_free",
    ),
    _option("--keep-incomplete", "keep rows that lack a feature", action="store_true"),
    _option("--clean-first", "clean the input on the way", action="store_true"),
)
def _features(spark, args):
    """Write a feature table."""
    prepare.run_feature_build(
        spark,
        args.cleaned,
        args.output,
        args.variant,
        args.keep_incomplete,
        args.clean_first,
    )


@_command(
    "train",
    _FEATURES,
    _REGISTRY,
    _SETTINGS,
    _SKIP_FOLDS,
    _option(
        "--skip-registration",
        "save the model without giving it a version",
        action="store_true",
    ),
    _option(
        "--tail-share",
        "stop early on this last share of the fitted rows",
        type=float,
        default=0.0,
    ),
)
def _train(spark, args):
    """Train a single global model on all cities."""
    training = train.run_training(
        args.features,
        Registry(spark, args.registry),
        _load_tree_settings(spark, args),
        cross_validate=not args.skip_folds,
        register=not args.skip_registration,
        tail_share=args.tail_share,
    )
    return training.stage_scores()


@_command(
    "train-bounds",
    _FEATURES,
    _REGISTRY,
    _SETTINGS,
    _option(
        "--coverage",
        "share of outcomes that the bounds should hold",
        type=float,
        default=COVERAGE,
    ),
)
def _train_bounds(spark, args):
    """Train a model with prediction intervals."""
    registry = Registry(spark, args.registry)
    return train.run_interval_training(
        args.features, registry, _load_tree_settings(spark, args), args.coverage
    )


@_command("train-cities", _FEATURES, _REGISTRY, _SETTINGS)
def _train_cities(spark, args):
    """Train one model per city."""
    return train.run_city_training(
        args.features, Registry(spark, args.registry), _load_tree_settings(spark, args)
    )


@_command(
    "tune",
    _FEATURES,
    _REGISTRY,
    _option("--short", "search among small ensembles only", action="store_true"),
    _option("--trials", "number of trials", type=int),
    _option(
        "--concurrent", "trials that run at a time", type=int, default=CONCURRENT_TRIALS
    ),
    _SEARCH_NAME,
)
def _tune(spark, args):
    """Tune tree hyperparameters and save the best configuration."""
    plan = SHORT_SEARCH if args.short else SearchPlan()
    plan = replace(plan, trials=args.trials or plan.trials, concurrent=args.concurrent)
    return experiments.run_tuning(
        args.features, Registry(spark, args.registry), plan, args.name
    ).where("is_best")


@_command(
    "tune-cities",
    _FEATURES,
    _REGISTRY,
    _option(
        "--trials", "number of trials per city", type=int, default=CITY_SEARCH.trials
    ),
    _option(
        "--concurrent",
        "a city's trials in one wave",
        type=int,
        default=CITY_SEARCH.concurrent,
    ),
    _SEARCH_NAME,
)
def _tune_cities(spark, args):
    """Tune tree hyperparameters per city for use by retrain-tuned."""
    plan = replace(CITY_SEARCH, trials=args.trials, concurrent=args.concurrent)
    registry = Registry(spark, args.registry)
    return city_experiments.run_city_tuning(
        args.features, registry, plan, args.name
    ).where("is_best")


@_command(
    "retrain-tuned",
    _FEATURES,
    _REGISTRY,
    _option("--runs", "run log that a new registry starts from"),
    _option("--versions", "model versions that a new registry starts from"),
    _THRESHOLD,
)
def _retrain_tuned(spark, args):
    """Retrain each tuned city's model with its best hyperparameters and run champion/challenger promotion."""
    registry = Registry(spark, args.registry, args.runs, args.versions)
    return city_experiments.run_tuned_retraining(
        args.features, registry, args.threshold
    )


@_command(
    "compare-cities",
    _FEATURES,
    _REGISTRY,
    _option("pretrained", "table of ready-made models"),
    _CONFIG,
    _MODEL_FILTER,
)
def _compare_cities(spark, args):
    """Rank model types for each city using a per-city train/test split."""
    pretrained = read_table(
        spark,
        args.pretrained,
        schemas.TABLES["pretrained_models"],
        "table of pretrained models",
    )
    registry = Registry(spark, args.registry)
    return city_experiments.run_city_comparison(
        args.features, registry, pretrained, args.config, args.model
    )


@_command(
    "trends",
    _MASTER,
    _OUTPUT,
    _option(
        "--prior-scale",
        "a greater one finds more changes",
        type=float,
        default=ChangeSettings.prior_scale,
    ),
)
def _trends(spark, args):
    """Detect changepoints in each city's PM2.5 trend."""
    changes = trend_changes(
        _read_master(spark, args), ChangeSettings(prior_scale=args.prior_scale)
    )
    return write_table(changes, args.output).where("is_change")


@_command("compare", _FEATURES, _REGISTRY, _CONFIG, _MODEL_FILTER)
def _compare(spark, args):
    """Rank model types on a shared train/test split."""
    return experiments.run_comparison(
        args.features, Registry(spark, args.registry), args.config, args.model
    )


@_command("promote", _VERSIONS, _option("runs", "the run log"), _SEED, _THRESHOLD)
def _promote(spark, args):
    """Run champion/challenger promotion for the latest version of each model."""
    runs = read_table(spark, args.runs, schemas.TABLES["training_runs"], "run log")
    return serve.run_promotion(
        serve.version_table(spark, args.versions, args.seed), runs, args.threshold
    )


@_command(
    "score",
    _DATA,
    _OUTPUT,
    _option("quarantine", "table of the requests that get no answer"),
)
def _score(spark, args):
    """Score the table of forecast requests."""
    return serve.run_request_scoring(spark, args.data, args.output, args.quarantine)


@_command("score-trained", _DATA, _WORKSPACE, _OUTPUT, _PER_CITY)
def _score_trained(spark, args):
    """Score and log forecast requests with the workspace's champion model, quarantining invalid requests."""
    service = Service(spark, args.data, args.workspace, args.per_city)
    return write_table(
        service.answer(read_input(spark, args.data, "forecast_requests")), args.output
    )


@_command(
    "forecast-trained",
    _DATA,
    _WORKSPACE,
    _TIME,
    _PER_CITY,
    _option("--hours", "to serve", type=int, default=1),
)
def _forecast_trained(spark, args):
    """Generate and log forecasts for every city with the workspace's champion model."""
    service = Service(spark, args.data, args.workspace, args.per_city)
    return service.forecast(args.time or datetime.now(UTC), args.hours)


@_command("monitor", _DATA, _WORKSPACE, _PER_CITY, _DRIFT_LIMIT)
def _monitor(spark, args):
    """Write daily drift alerts for the workspace's forecast log."""
    return (
        Service(spark, args.data, args.workspace, args.per_city)
        .monitor(args.limit)
        .where("alert")
    )


@_command(
    "replay-service",
    _DATA,
    _WORKSPACE,
    _option("start", "ISO time at which training ends and serving begins", type=as_utc),
    _option("days", "days to serve", type=int),
    _SETTINGS,
)
def _replay_service(spark, args):
    """Train up to a historical cutoff, then replay serving and monitoring for the following days."""
    return Service(spark, args.data, args.workspace).run(
        args.start, args.days, _load_tree_settings(spark, args)
    )


@_command("rollback", _DATA, _VERSIONS, _SEED, _DRIFT_LIMIT)
def _rollback(spark, args):
    """Roll back to the previous champion model for each city with forecast drift."""
    return serve.run_rollback(
        serve.version_table(spark, args.versions, args.seed), args.data, args.limit
    )


@_command("forecast", _DATA, _OUTPUT, _TIME)
def _forecast(spark, args):
    """Forecast tomorrow's PM2.5 for every city."""
    return serve.run_city_forecasts(spark, args.data, args.output, args.time)


@_command("drift", _DATA, _OUTPUT, _DRIFT_LIMIT)
def _drift(spark, args):
    """Write daily forecast drift alerts per city."""
    return serve.run_drift_check(spark, args.data, args.output, args.limit).where(
        "alert"
    )


@_command(
    "retrain",
    _DATA,
    _WORKSPACE,
    _option("run_date", "the run's date", type=date.fromisoformat),
    _option("--stage", "run this stage alone", choices=retrain.STAGES),
    _option(
        "--through", "go on week by week through this date", type=date.fromisoformat
    ),
    _THRESHOLD,
    _SKIP_FOLDS,
    _SEED,
    _SETTINGS,
)
def _retrain(spark, args):
    """Run or resume the weekly pipeline from ingestion to promotion."""
    settings = _load_tree_settings(spark, args)
    pipeline = retrain.WeeklyRetrain(
        spark,
        args.data,
        args.workspace,
        args.run_date,
        args.seed,
        settings,
        args.threshold,
        not args.skip_folds,
    )
    return (
        pipeline.run_stage(args.stage)
        if args.stage
        else pipeline.run_through(args.through or args.run_date)
    )


@_command(
    "stream",
    _option("name", "the streaming job", choices=wiring.STREAMS),
    _option("source", "folder in which Parquet files arrive"),
    *_STREAMING_OPTIONS,
)
def _stream(spark, args):
    """Process newly arrived files with a streaming job."""
    return _run_streaming_job(
        wiring.STREAMS[args.name](spark, args.data, args.workspace), args, args.source
    )


@_command(
    "stream-monitor",
    _option("forecasts", "folder in which the forecast log arrives"),
    _option("hours", "folder in which rows of the master arrive"),
    _option("batches", "folder in which hourly batches and corrections arrive"),
    *_STREAMING_OPTIONS,
    _DRIFT_LIMIT,
)
def _stream_monitor(spark, args):
    """Match forecasts with measurements that arrive later, and keep the drift alerts up to date."""
    monitor = wiring.live_monitor(spark, args.data, args.workspace, limit=args.limit)
    _run_streaming_job(monitor, args, args.forecasts, args.hours, args.batches)
    return monitor.alerts()


@_command(
    "stream-settle",
    _option("forecasts", "folder in which the forecast log arrives"),
    _option("hours", "folder in which measured hours arrive"),
    *_STREAMING_OPTIONS,
    _option(
        "--patience",
        "hours to wait for the other side",
        type=int,
        default=MAX_WAIT_HOURS,
    ),
)
def _stream_settle(spark, args):
    """Append one final row per forecast with its measurement, or null on timeout."""
    job = wiring.settlement(
        spark, args.data, args.workspace, patience_hours=args.patience
    )
    return _run_streaming_job(job, args, args.forecasts, args.hours)


@_command(
    "stream-closed-hours",
    _option("batches", "folder in which hourly batches arrive, in order"),
    *_STREAMING_OPTIONS,
    _option(
        "--delay",
        "hours by which a later row closes an hour",
        type=int,
        default=CLOSING_DELAY_HOURS,
    ),
    _option(
        "--silence", "hours after which a silent city's open hours close", type=int
    ),
)
def _stream_closed_hours(spark, args):
    """Emit one final forecast when each hourly window closes, and quarantine late rows."""
    job = wiring.closed_hours(
        spark,
        args.data,
        args.workspace,
        delay_hours=args.delay,
        silence_hours=args.silence,
    )
    return _run_streaming_job(job, args, args.batches)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hazecast", description="Day-ahead PM2.5 forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(), args)
    except HazecastError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
    return 0
