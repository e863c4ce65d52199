"""Keep registry replicas in sync with the change data capture (CDC) log. Changes may arrive in any order."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from millwatch.algorithms.joins import join_dimension
from millwatch.operators.decoding import with_json_document
from millwatch.operators.readings import get_rejected_rows
from millwatch.operators.registry import (
    ASSET_STATE_COLUMNS,
    states_from_changes,
    filter_changes_by_table,
    states_from_export,
    denormalize_assets,
    get_latest_states,
)
from millwatch.schemas import (
    ASSETS,
    CAPTURED_TABLES,
    HEARTBEAT_TABLE,
    ORGANIZATIONS,
    REGISTRY_CHANGES,
    SITES,
    Table,
)
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.schedule import Schedule


def run_sync(
    spark: SparkSession,
    changes: str,
    registry: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Merge inserts, updates and deletes into replicas of the four registry tables, bootstrapped from their exports.

    Outputs: one versioned table per registry table, read with `read_replica`, and the `suspect_changes` log.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_changes = batch.rows(REGISTRY_CHANGES)
        counts = new_changes.selectExpr(
            *[f"count_if(source_table = '{table.name}')" for table in CAPTURED_TABLES]
        ).first()
        for table, change_count in zip(CAPTURED_TABLES, counts):
            states = states_from_changes(new_changes, table, table.columns)
            if not batch.table(table.name).latest().number:
                states = states.unionByName(
                    states_from_export(
                        read_table(batch.spark, registry, table), table.columns
                    )
                )
            elif not change_count:
                continue
            batch.merge(
                table.name,
                states,
                lambda existing, updates: get_latest_states(
                    existing.unionByName(updates)
                ),
            )
        batch.append("suspect_changes", _find_suspect_changes(new_changes))

    return run_micro_batches(
        spark,
        [StreamInput(REGISTRY_CHANGES, changes)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def read_replica(spark: SparkSession, output: str, table: Table) -> DataFrame:
    """Read a replica's non-deleted rows, with their `row_key` and the LSN of their latest change as `last_lsn`."""
    states = VersionedTable(spark, f"{output}/{table.name}").read()
    return states.filter("present").selectExpr(
        "row_key", *table.columns, "lsn AS last_lsn"
    )


def run_records(
    spark: SparkSession,
    changes: str,
    registry: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Maintain a denormalized record for every asset in the `records` versioned table.

    Each batch recomputes only the assets that changed or whose site or organization changed.
    """

    def process_batch(batch: MicroBatch) -> None:
        is_first_batch = batch.carried(ASSETS.name) is None
        organizations = _apply_changes(batch, registry, ORGANIZATIONS, ["name"])
        sites = _apply_changes(
            batch, registry, SITES, ["org_id", "name", "location", "timezone"]
        )
        assets = _apply_changes(
            batch, registry, ASSETS, ["device_class", *ASSET_STATE_COLUMNS]
        )
        new_changes = batch.rows(REGISTRY_CHANGES)
        affected_ids = (
            assets.select("id")
            if is_first_batch
            else materialize(_get_affected_asset_ids(new_changes, assets, sites))
        )
        records = denormalize_assets(
            assets.join(affected_ids, "id", "left_semi"), sites, organizations
        )

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(
                affected_ids.toDF("asset_id"), "asset_id", "left_anti"
            ).unionByName(updates)

        batch.merge(
            "records", records.withColumn("site_id", expr("bigint(site_id)")), upsert
        )

    return run_micro_batches(
        spark,
        [StreamInput(REGISTRY_CHANGES, changes)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def _apply_changes(
    batch: MicroBatch, registry: str, table: Table, columns: list[str]
) -> DataFrame:
    """Apply this batch's changes to a table and return its non-deleted rows.

    The ID and foreign keys are returned as strings to match the change log's keys.
    """
    export_states = states_from_export(
        read_table(batch.spark, registry, table), columns
    )
    change_states = states_from_changes(batch.rows(REGISTRY_CHANGES), table, columns)
    states = batch.carry_and_use(
        table.name,
        get_latest_states(
            batch.with_carried(table.name, change_states, initial=export_states)
        ),
    )
    select_exprs = [
        f"string({name}) AS {name}" if name in table.parents else name
        for name in columns
    ]
    return states.filter("present").selectExpr("row_key AS id", *select_exprs)


def _get_affected_asset_ids(
    changes: DataFrame, assets: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the IDs of assets that changed or that currently belong to a changed site or organization."""

    def get_changed_ids(table: Table) -> DataFrame:
        return filter_changes_by_table(changes, table).selectExpr("row_key AS id")

    def propagate_to_children(
        parent_ids: DataFrame, level: tuple[Table, DataFrame]
    ) -> DataFrame:
        table, rows = level
        (foreign_key,) = table.parents
        children = join_dimension(
            rows, parent_ids.toDF(foreign_key).distinct(), [foreign_key], "left_semi"
        )
        return children.select("id").union(get_changed_ids(table))

    return functools.reduce(
        propagate_to_children,
        [(SITES, sites), (ASSETS, assets)],
        get_changed_ids(ORGANIZATIONS),
    ).distinct()


def _find_suspect_changes(changes: DataFrame) -> DataFrame:
    """The changes to unknown tables, and those that lack an image that their operation calls for."""
    parsed = changes.filter(col("source_table") != HEARTBEAT_TABLE)
    for image in ("before", "after"):
        parsed = with_json_document(
            parsed, keys=[], text=f"{image}_image"
        ).withColumnRenamed("document", image)
    validation_rules = {
        "unknown_table": f"source_table IN {tuple(table.name for table in CAPTURED_TABLES)}",
        "unreadable_after_image": "op = 'd' OR after IS NOT NULL",
        "unreadable_before_image": "op NOT IN ('u', 'd') OR before IS NOT NULL",
    }
    return get_rejected_rows(parsed, validation_rules).drop("before", "after")
