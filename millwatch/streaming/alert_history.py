"""Streaming job that writes alerts to the alert history.

Outputs: the versioned table `history` and the log `quarantine`. In addition to the exported history's columns, the
table has `event_ms` and the source `message_id` of each inserted alert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import first_per_key
from millwatch.operators.alerts import with_event_ms
from millwatch.operators.decoding import ALERT_REQUIREMENTS, with_alert_fields
from millwatch.operators.readings import first_failed_requirement
from millwatch.operators.registry import with_defaults
from millwatch.schemas import ALERTS_HISTORY, ALERT_MESSAGES, ASSETS
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.intake import accepted
from millwatch.streaming.schedule import Schedule

REQUIREMENTS = ALERT_REQUIREMENTS | {"no_time": "alert_ts IS NOT NULL"}

# Columns that identify an alert. Comparison is null-safe, so two null metrics match.
DEDUP_KEYS = ("asset_id", "rule_id", "metric_name", "event_ms")


def run(
    spark: SparkSession,
    alerts: str,
    registry: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Insert new alerts for registered assets into the history. The first run seeds the table from the export."""
    history = VersionedTable(spark, f"{output}/history")
    if not history.latest().number:
        exported_df = with_event_ms(read_table(spark, registry, ALERTS_HISTORY))
        last_id = exported_df.agg(F.max("id")).first()[0] or 0
        history.append(
            exported_df.selectExpr("*", "bigint(NULL) AS message_id"),
            notes={"last_id": last_id},
        )

    def decode(df: DataFrame) -> DataFrame:
        return (
            with_alert_fields(df)
            .withColumn("reason", first_failed_requirement(REQUIREMENTS))
            .drop("document")
        )

    def ingest(batch: MicroBatch) -> None:
        assets_df = read_table(batch.spark, registry, ASSETS).selectExpr(
            "id AS asset_id", "true AS registered"
        )
        reason = coalesce(
            "reason", first_failed_requirement({"unknown_asset": "registered"})
        )
        checked_df = join_dimension(
            batch.rows(ALERT_MESSAGES), assets_df, ["asset_id"]
        ).withColumn("reason", reason)
        valid_df = accepted(batch, checked_df, ALERT_MESSAGES).withColumnRenamed(
            "alert_ts", "event_ms"
        )
        history_table = batch.table("history")
        new_df = materialize(_filter_new_alerts(valid_df, history_table.read()))
        last_id = history_table.latest().notes["last_id"]
        batch.commit(
            "history",
            _to_history_rows(new_df, last_id),
            notes={"last_id": last_id + new_df.count()},
        )

    return run_micro_batches(
        spark,
        [StreamInput(ALERT_MESSAGES, alerts, decode)],
        ingest,
        output,
        checkpoint,
        schedule,
    )


def _filter_new_alerts(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Deduplicate alerts and drop those already stored. Their time range is pushed down to skip older history files."""
    min_ms, max_ms = df.agg(F.min("event_ms"), F.max("event_ms")).first()
    in_range_df = history_df.filter(col("event_ms").between(min_ms, max_ms))
    known_df = in_range_df.selectExpr(
        *[f"{key} AS known_{key}" for key in DEDUP_KEYS]
    ).distinct()
    join_expr = " AND ".join(f"{key} <=> known_{key}" for key in DEDUP_KEYS)
    return first_per_key(df, DEDUP_KEYS, ["ingest_ts", "message_id"]).join(
        known_df, expr(join_expr), "left_anti"
    )


def _to_history_rows(alerts_df: DataFrame, last_id: int) -> DataFrame:
    filled_df = with_defaults(alerts_df, ALERTS_HISTORY.defaults)
    numbered_df = Ordering.of(alerts_df, [], ["message_id"]).numbered(
        filled_df, "id", first=last_id + 1
    )
    derived_columns = {
        "event_timestamp": expr("timestamp_micros(try_multiply(event_ms, 1000))"),
        "created_at": timestamp_millis("ingest_ts"),
    }
    return numbered_df.withColumns(derived_columns).select(
        *ALERTS_HISTORY.columns, "event_ms", "message_id"
    )
