"""Lake backfills: insert missing readings and correct readings calibrated from a stale registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import join_as_of, join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import first_per_key
from millwatch.jobs.lake import with_ingest_date
from millwatch.operators.decoding import READING_REQUIREMENTS, with_json_fields
from millwatch.operators.readings import first_failed_requirement
from millwatch.operators.registry import (
    states_from_changes,
    get_effective_states,
    with_defaults,
)
from millwatch.schemas import (
    ASSETS,
    GATEWAY_QUEUE,
    READINGS,
    READING_FIELDS,
    REGISTRY_CHANGES,
)
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable

# Event counters reset on reboot, so a reading is identified by this composite key.
READING_KEY_COLUMNS = ["event_id", "event_ts"]


def merge_backlog(
    spark: SparkSession, data_dir: str, lake: str, quarantine: str
) -> DataFrame:
    """Insert queued gateway readings that are missing from a raw lake in one commit, and return them.

    Inserted rows get negative record ids to avoid collisions with later loads, and use their enqueue time as the
    ingest time. The table at `quarantine` is overwritten with the entries that fail validation.
    """
    requirements = READING_REQUIREMENTS | {"no_event_id": "event_id IS NOT NULL"}
    entries_df = with_json_fields(
        read_table(spark, data_dir, GATEWAY_QUEUE).distinct(), READING_FIELDS
    )
    entries_df = materialize(
        entries_df.withColumn("reason", first_failed_requirement(requirements)).drop(
            "document"
        )
    )
    invalid_df = entries_df.filter("reason IS NOT NULL").select(
        *GATEWAY_QUEUE.columns, "reason"
    )
    VersionedTable(spark, quarantine).replace(invalid_df)

    table = VersionedTable(spark, lake)
    base = table.latest()
    existing_df = table.read(base)
    valid_df = entries_df.filter("reason IS NULL").selectExpr(
        *READING_FIELDS, "created_at AS ingest_ts", "gateway_id", "id AS queue_id"
    )
    queued_keys_df = valid_df.select(READING_KEY_COLUMNS).distinct()
    existing_keys_df = join_dimension(
        existing_df.select(READING_KEY_COLUMNS),
        queued_keys_df,
        READING_KEY_COLUMNS,
        "left_semi",
    ).distinct()
    deduplicated_df = first_per_key(
        valid_df, READING_KEY_COLUMNS, ["gateway_id", "queue_id"]
    )
    missing_df = materialize(
        deduplicated_df.join(existing_keys_df, READING_KEY_COLUMNS, "left_anti")
    )
    missing_count = missing_df.count()
    if not missing_count:
        return missing_df

    existing_count, min_record_id = existing_df.selectExpr(
        "count(*)", "least(min(record_id), 0)"
    ).first()
    arrival_order = Ordering.of(
        missing_df, [], ["ingest_ts", "queue_id", "xxhash64(gateway_id)"]
    )
    inserts_df = arrival_order.numbered(
        missing_df, "record_id", first=min_record_id - missing_count
    )
    added_segments = table.stage(with_ingest_date(inserts_df.select(*READINGS.columns)))
    if (
        table.read(base, base.segments + added_segments).count()
        != existing_count + missing_count
    ):
        raise RuntimeError(
            f"{lake} would not grow by exactly the missing readings, so nothing was committed"
        )
    table.commit("append", existing_df.schema, added_segments)
    return missing_df


def recalibrate(spark: SparkSession, data_dir: str, lake: str) -> DataFrame:
    """Recalibrate enriched lake rows whose calibration constant differs from the change log as of their event time.

    Affected partitions are rewritten in one commit. Returns the corrected readings with their old
    and new constant and value.
    """
    changes_df = states_from_changes(
        read_table(spark, data_dir, REGISTRY_CHANGES), ASSETS, ["calibration_constant"]
    )
    calibrations_df = materialize(
        with_defaults(get_effective_states(changes_df)).selectExpr(
            "row_key AS asset_id", "ts_ms", "calibration_constant AS new_constant"
        )
    )

    def with_new_constant(df: DataFrame) -> DataFrame:
        return join_as_of(
            df, calibrations_df, "asset_id", "event_ts", "ts_ms", "record_id"
        )

    table = VersionedTable(spark, lake)
    base = table.latest()
    is_stale = "new_constant <> calibration_constant"
    corrections_df = materialize(
        with_new_constant(table.read(base))
        .filter(is_stale)
        .selectExpr(
            "record_id",
            "asset_id",
            "calibration_constant AS old_constant",
            "new_constant",
            "value AS old_value",
            "sent_value * new_constant AS new_value",
            "string(event_date) AS event_date",
        )
    )
    affected_segments = base.segments_in(
        {date for (date,) in corrections_df.select("event_date").distinct().collect()}
    )
    if affected_segments:
        existing_df = table.read(base, affected_segments)
        corrected_cols = {
            "value": expr(f"if({is_stale}, sent_value * new_constant, value)"),
            "calibration_constant": expr(
                f"if({is_stale}, new_constant, calibration_constant)"
            ),
        }
        updated_df = (
            with_new_constant(existing_df)
            .withColumns(corrected_cols)
            .select(*existing_df.columns)
        )
        table.commit(
            "update", existing_df.schema, table.stage(updated_df), affected_segments
        )
    return corrections_df.drop("event_date")
