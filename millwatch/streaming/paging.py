"""Streaming jobs that turn alerts into pages. Each job appends to the `pages` and `quarantine` logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from millwatch.algorithms.ordering import Ordering
from millwatch.constants import COOLDOWN_MS
from millwatch.functions.json_fields import has_key
from millwatch.functions.topics import topic_matches
from millwatch.operators.alerts import alert_records
from millwatch.operators.breaches import breaches
from millwatch.operators.enrichment import enrich
from millwatch.operators.outages import (
    OUTAGE_STATE_COLUMNS,
    build_outage_versions,
    filter_unmuted_alerts,
    with_muted_as_planned,
)
from millwatch.operators.paging import ASSET_RULE_KEYS, AlertThrottler
from millwatch.schemas import (
    ALERT_KEYS,
    ALERT_MESSAGES,
    ASSETS,
    BROKER_MESSAGES,
    PLANNED_OUTAGES,
    REGISTRY_CHANGES,
)
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_tables
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.detectors import DETECTOR_COLUMNS, heat_alerts
from millwatch.streaming.enrichment import WAITING, follow_table, registry_clock
from millwatch.streaming.intake import (
    alerts_in,
    judge_alerts,
    judge_readings,
    readings_in,
)
from millwatch.streaming.schedule import Schedule

# The alert payload must contain the triggered value key, but any value is accepted.
HAS_TRIGGERED_VALUE = f"triggered_value IS NOT NULL OR {has_key('payload', ALERT_KEYS['triggered_value'])}"


def run(
    spark: SparkSession,
    alerts: str,
    output: str,
    checkpoint: str,
    quiet_ms: int = COOLDOWN_MS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Page once per asset and rule in each cooldown period, by arrival time, and count suppressed alerts.

    Additional outputs: the `decisions` log, which records every alert, and the `suppressed_counts` versioned table.
    """
    throttler = AlertThrottler("ingest_ts", "message_id", quiet_ms=quiet_ms)

    def decode(messages: DataFrame) -> DataFrame:
        return judge_alerts(
            messages, ["triggered_value"], {"no_value": HAS_TRIGGERED_VALUE}
        )

    def process_batch(batch: MicroBatch) -> None:
        new_alerts = alerts_in(batch)
        decisions = _process_alerts(
            batch, throttler, new_alerts, batch.clock(ALERT_MESSAGES)
        )
        previous_counts = batch.carried("suppressed_counts")
        ordering = Ordering.of(new_alerts, ASSET_RULE_KEYS, ["ingest_ts", "message_id"])
        with_prior_counts = ordering.preceding(
            decisions,
            sums={"suppressed_count": "bigint(NOT paged)"},
            seed=previous_counts,
        )
        running_count = expr("coalesce(suppressed_count, 0L) + bigint(NOT paged)")
        batch.append(
            "decisions", with_prior_counts.withColumn("suppressed_count", running_count)
        )

        batch_counts = throttler.tally(decisions).select(
            *ASSET_RULE_KEYS, "suppressed_count"
        )
        combined_counts = batch.with_carried("suppressed_counts", batch_counts)
        totals = combined_counts.groupBy(*ASSET_RULE_KEYS).agg(
            expr("sum(suppressed_count) AS suppressed_count")
        )
        batch.carry("suppressed_counts", totals)
        batch.merge("suppressed_counts", totals, lambda _, updates: updates)

    return run_micro_batches(
        spark,
        [StreamInput(ALERT_MESSAGES, alerts, decode)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def run_with_outages(
    spark: SparkSession,
    alerts: str,
    changes: str,
    registry: str,
    output: str,
    checkpoint: str,
    quiet_ms: int = COOLDOWN_MS,
    max_change_delay_ms: int | None = None,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Page like `run`, but mute alerts during planned outages, using the plan as of each alert's arrival.

    An alert is buffered until the change log passes its arrival time, or for at most `max_change_delay_ms` if set.
    Additional output: the `decisions` log, where each alert's `outcome` is 'muted', 'paged' or 'suppressed'.
    """
    throttler = AlertThrottler("ingest_ts", "message_id", quiet_ms=quiet_ms)

    def decode(messages: DataFrame) -> DataFrame:
        return judge_alerts(messages, ["alert_ts"], {"no_time": "alert_ts IS NOT NULL"})

    def process_batch(batch: MicroBatch) -> None:
        new_alerts = alerts_in(batch)
        registry_watermark_ms = registry_clock(
            batch, ALERT_MESSAGES, max_change_delay_ms
        )
        watermark_ms = min(registry_watermark_ms, batch.clock(ALERT_MESSAGES))
        outage_versions = materialize(
            build_outage_versions(
                follow_table(
                    batch, registry, PLANNED_OUTAGES, OUTAGE_STATE_COLUMNS, watermark_ms
                )
            )
        )
        ready_alerts = batch.release(
            WAITING, new_alerts, "ingest_ts", registry_watermark_ms
        )
        with_mute_flag = materialize(
            with_muted_as_planned(
                ready_alerts, outage_versions, batch.carry_time("decided", watermark_ms)
            )
        )
        decisions = _process_alerts(
            batch,
            throttler,
            with_mute_flag.filter("NOT muted").drop("muted"),
            watermark_ms,
        )
        unmuted = decisions.selectExpr(
            *new_alerts.columns, "if(paged, 'paged', 'suppressed') AS outcome"
        )
        batch.append(
            "decisions",
            unmuted.union(
                with_mute_flag.filter("muted").selectExpr(
                    *new_alerts.columns, "'muted'"
                )
            ),
        )

    inputs = [
        StreamInput(ALERT_MESSAGES, alerts, decode),
        StreamInput(REGISTRY_CHANGES, changes),
    ]
    return run_micro_batches(
        spark, inputs, process_batch, output, checkpoint, schedule, holds_rows=True
    )


def run_from_sensors(
    spark: SparkSession,
    messages: str,
    registry: str,
    output: str,
    checkpoint: str,
    quiet_ms: int = COOLDOWN_MS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Page from broker messages: detect vibration followed by heat, mute planned outages and suppress alert storms.

    All stages use event time, so breaches are buffered until timestamp clamping guarantees no earlier ones can arrive.
    Additional output: the `alerts` log, which includes muted and suppressed alerts.
    """
    throttler = AlertThrottler("alert_ts", "record_id", quiet_ms=quiet_ms)

    def decode(raw_messages: DataFrame) -> DataFrame:
        return judge_readings(raw_messages.filter(topic_matches("topic")))

    def process_batch(batch: MicroBatch) -> None:
        assets, outages = read_tables(batch.spark, registry, ASSETS, PLANNED_OUTAGES)
        new_breaches = breaches(enrich(readings_in(batch), assets)).select(
            *DETECTOR_COLUMNS, "threshold_value"
        )
        watermark_ms = batch.event_clock(BROKER_MESSAGES)
        new_alerts = materialize(
            heat_alerts(
                batch, batch.release("breaches", new_breaches, "safe_ts", watermark_ms)
            )
        )
        batch.append("alerts", alert_records(new_alerts, logged_at="alert_ts"))
        _process_alerts(
            batch,
            throttler,
            filter_unmuted_alerts(new_alerts, outages, "1000 * alert_ts", "record_id"),
            watermark_ms,
        )

    inputs = [StreamInput(BROKER_MESSAGES, messages, decode)]
    return run_micro_batches(
        spark, inputs, process_batch, output, checkpoint, schedule, holds_rows=True
    )


def _process_alerts(
    batch: MicroBatch, throttler: AlertThrottler, alerts: DataFrame, watermark_ms: int
) -> DataFrame:
    """Throttle a batch's alerts and append the pages. Assumes no later batch has alerts before `watermark_ms`."""
    previous_pages = batch.carried("last_pages")
    decisions = materialize(throttler.decide(alerts, previous_pages))
    batch.append("pages", decisions.filter("paged").select(*alerts.columns))
    batch.carry(
        "last_pages", throttler.last_pages(decisions, previous_pages, watermark_ms)
    )
    return decisions
