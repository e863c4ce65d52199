"""Batch jobs that load the registry into the lake."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwatch.algorithms.picking import last_per_key
from millwatch.concurrency import SideBySide
from millwatch.constants import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from millwatch.operators.decoding import with_json_document
from millwatch.operators.registry import (
    ASSET_STATE_COLUMNS,
    COMMIT_ORDER,
    get_current_rows,
    get_effective_states,
    build_state_history,
    build_validity_periods,
    with_defaults,
)
from millwatch.operators.registry_audit import find_quality_issues, find_key_violations
from millwatch.schemas import ALERTS_HISTORY, ASSETS, CAPTURED_TABLES, REGISTRY_CHANGES
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_complete_table, read_table, read_tables
from millwatch.sources.versioned import VersionedTable

LOADED_TABLES = (*CAPTURED_TABLES, ALERTS_HISTORY)


def load_registry(spark: SparkSession, data_dir: str, output: str) -> None:
    """Load the five relational tables with defaults applied, and write data quality issues to the `findings` table.

    A missing column, a duplicate id or a null in a required column fails the job before anything is written.
    """
    with SideBySide(spark) as reads:
        futures = {
            table.name: reads.start(read_complete_table, spark, data_dir, table)
            for table in LOADED_TABLES
        }
    dfs = {name: future.result() for name, future in futures.items()}
    violations = functools.reduce(
        DataFrame.union,
        [find_key_violations(dfs[table.name], table) for table in LOADED_TABLES],
    )
    if violation := violations.first():
        raise ValueError(
            f"{violation.problem} in {violation.source_table} at id {violation.row_key}"
        )

    with SideBySide(spark) as writes:
        for table in LOADED_TABLES:
            target = VersionedTable(spark, f"{output}/{table.name}")
            writes.start(target.replace, with_defaults(dfs[table.name], table.defaults))
        quality_issues = [
            find_quality_issues(dfs[table.name], table, dfs) for table in LOADED_TABLES
        ]
        VersionedTable(spark, f"{output}/findings").replace(
            functools.reduce(DataFrame.union, quality_issues)
        )


def restore_registry(
    spark: SparkSession, data_dir: str, output: str, moment_ms: int
) -> DataFrame:
    """Restore the four registry tables as of `moment_ms`, adding `row_key` and `last_lsn` to each row.

    Returns the `unreadable_changes` table: any key's latest CDC event whose after-image is not a JSON object and
    therefore produced nulls.
    """
    changes = (
        read_table(spark, data_dir, REGISTRY_CHANGES)
        .filter(col("ts_ms") <= moment_ms)
        .drop("before_image")
    )
    captured = changes.filter(
        col("source_table").isin([table.name for table in CAPTURED_TABLES])
    )
    latest_changes = materialize(
        last_per_key(captured, ["source_table", "row_key"], COMMIT_ORDER)
    )
    report = VersionedTable(spark, f"{output}/unreadable_changes")
    with SideBySide(spark) as writes:
        for table in CAPTURED_TABLES:
            _, *columns = table.columns
            snapshot = get_current_rows(
                build_state_history(
                    read_table(spark, data_dir, table), latest_changes, table, columns
                )
            )
            id_expr = f"try_cast(row_key AS {table.columns['id']}) AS id"
            restored = snapshot.selectExpr(
                id_expr, *columns, "row_key", "lsn AS last_lsn"
            )
            writes.start(
                VersionedTable(spark, f"{output}/{table.name}").replace, restored
            )
        after_images = with_json_document(
            latest_changes.filter("op <> 'd'"), keys=[], text="after_image"
        )
        report.replace(after_images.filter("document IS NULL").drop("document"))
    return report.read()


def build_asset_dimension(spark: SparkSession, data_dir: str, dimension: str) -> None:
    """Write an SCD Type 2 dimension tracking each asset's site and settings. Open-ended validity bounds are null."""
    assets, changes = read_tables(spark, data_dir, ASSETS, REGISTRY_CHANGES)
    periods = build_validity_periods(
        get_effective_states(
            build_state_history(assets, changes, ASSETS, ASSET_STATE_COLUMNS)
        ),
        ASSET_STATE_COLUMNS,
    )
    versions = periods.selectExpr(
        "row_key AS asset_id",
        "version_no",
        f"nullif(valid_from_ms, {MIN_TIMESTAMP_MS}) AS valid_from_ms",
        f"nullif(valid_to_ms, {MAX_TIMESTAMP_MS}) AS valid_to_ms",
        *ASSET_STATE_COLUMNS,
    )
    VersionedTable(spark, dimension).replace(versions)
