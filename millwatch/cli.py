"""Command-line interface: one subcommand per job, with options generated from the job function's signature."""

import argparse
import dataclasses
import enum
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.jobs import (
    backfills,
    backlog,
    hot_store,
    lake,
    predictions,
    rollups,
    scoring,
    telemetry,
)
from millwatch.jobs.registry import (
    build_asset_dimension,
    load_registry,
    restore_registry,
)
from millwatch.models import (
    failure_probability,
    operating_modes,
    outlook,
    remaining_life,
)
from millwatch.plans.index import discover_queries
from millwatch.session import build_session
from millwatch.sources.expiry import releasable
from millwatch.streaming import (
    alert_history,
    bridge,
    core,
    detectors,
    enrichment,
    hot_points,
    lake_ingest,
    late_routing,
    minute_windows,
    paging,
    redeliveries,
    registry,
    risk,
    silences,
)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a data directory and optionally write the full result to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def list_queries() -> str:
    """List the built-in queries with a one-line description of each."""
    return "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )


STREAMS = {
    "bridge": bridge.run,
    "forward": bridge.forward,
    "filter-redeliveries": redeliveries.run,
    "route-late": late_routing.run,
    "watch-silences": silences.run,
    "sync-registry": registry.run_sync,
    "keep-records": registry.run_records,
    "enrich-as-of": enrichment.run_as_of,
    "enrich-by-arrival": enrichment.run_by_arrival,
    "aggregate-minutes": minute_windows.run,
    "aggregate-minutes-shared": minute_windows.run_with_shared_watermark,
    "ingest-lake": lake_ingest.run,
    "ingest-lake-catalog": lake_ingest.run_into_catalog,
    "write-points": hot_points.run,
    "write-dynamic-points": hot_points.run_dynamic,
    "feed-hot-table": hot_points.run_into_table,
    "detect": detectors.run,
    "detect-on-arrival": detectors.run_moving_average,
    "track-warnings": detectors.run_warnings,
    "track-risk": risk.run,
    "serve-outlook": risk.serve,
    "page": paging.run,
    "page-with-outages": paging.run_with_outages,
    "page-from-sensors": paging.run_from_sensors,
    "store-alerts": alert_history.run,
    "core": core.run,
    "live-core": core.run_live,
}

BATCH_JOBS = {
    "decode-archive": telemetry.decode_archive,
    "route-by-asset": telemetry.route_by_asset,
    "bootstrap-detector": telemetry.bootstrap_detector,
    "replay-backlog": backlog.replay_backlog,
    "load-registry": load_registry,
    "restore-registry": restore_registry,
    "build-asset-dimension": build_asset_dimension,
    "load-raw-lake": lake.load_raw,
    "load-enriched-lake": lake.load_enriched,
    "compact": lake.compact_lake,
    "compact-table": lake.compact_table,
    "expire": lake.expire_lake,
    "list-releasable": releasable,
    "compact-and-score": scoring.compact_and_score,
    "compact-and-score-catalog": scoring.compact_and_score_in_catalog,
    "scoring-coverage": scoring.scoring_coverage,
    "merge-backlog": backfills.merge_backlog,
    "recalibrate": backfills.recalibrate,
    "roll-up": rollups.roll_up,
    "split-by-lateness": rollups.split_by_lateness,
    "recover-late": rollups.recover_late,
    "maintain-hot-table": hot_store.maintain,
    "expire-hot-points": hot_store.expire_points,
    "dashboard": hot_store.dashboard,
    "read-hot-series": hot_store.read_series,
    "sketch-series": hot_store.sketch_series,
    "assess-risk": predictions.assess_risk,
    "predict-hours": predictions.predict_hours,
    "build-features": predictions.build_features,
    "prepare-life": remaining_life.prepare,
    "train-life": remaining_life.train,
    "score-life": remaining_life.score,
    "train-outlook": outlook.train,
    "evaluate-outlook": outlook.evaluate,
    "learn-failure-probability": failure_probability.train_and_score,
    "learn-modes": operating_modes.learn_modes,
}

COMMANDS = {"query": run_query, "list-queries": list_queries, **STREAMS, **BATCH_JOBS}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run one command. Streaming queries run according to their schedule; DataFrame results show their first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwatch").setLevel(logging.INFO)
    command = jobs[options["command"]]
    if "spark" in _get_cli_parameters(command):
        options["spark"] = SparkSession.getActiveSession() or build_session(
            f"millwatch {options['command']}"
        )
    result = _call_with_options(command, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millwatch", description="Factory sensor telemetry on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Add an option for each parameter of `func`. A dataclass, such as a schedule, expands to one option per field."""
    for name, parameter in _get_cli_parameters(func).items():
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif typing.get_origin(parameter.annotation) is Sequence:
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="*",
                default=parameter.default,
                help="default %(default)s",
            )
        elif parameter.default is not parameter.empty:
            choices = list(arg_type) if issubclass(arg_type, enum.Enum) else None
            parser.add_argument(
                flag,
                type=arg_type,
                choices=choices,
                default=parameter.default,
                help="default %(default)s",
            )
        elif arg_type is not SparkSession:
            parser.add_argument(flag, type=arg_type, required=True)


def _call_with_options(func: Callable, options: dict) -> object:
    kwargs = {
        name: (
            _call_with_options(parameter.annotation, options)
            if dataclasses.is_dataclass(parameter.annotation)
            else options[name]
        )
        for name, parameter in _get_cli_parameters(func).items()
    }
    return func(**kwargs)


def _get_cli_parameters(func: Callable) -> dict[str, inspect.Parameter]:
    """Return the parameters that the CLI supplies. Keyword-only parameters are reserved for Python callers."""
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    }
