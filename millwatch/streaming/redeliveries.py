"""Deduplicate redelivered readings in the live stream. The output is the `passed` log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from millwatch.algorithms.grouping import aggregate_sparse
from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import last_per_key
from millwatch.algorithms.throttle import Throttle
from millwatch.operators.readings import ARRIVAL_ORDER
from millwatch.schemas import READINGS
from millwatch.sources.scratch import materialize
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.schedule import Schedule

DEDUP_WINDOW_MS = 600_000

DEDUP_KEYS = ("event_ts", "event_id")
HAS_DEDUP_KEYS = "event_id IS NOT NULL AND event_ts IS NOT NULL"


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    checkpoint: str,
    memory_ms: int = DEDUP_WINDOW_MS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Drop duplicates that arrive less than `memory_ms` after an emitted reading, then expire that reading's state.

    Spark's built-in streaming deduplication evicts state at batch boundaries, so its result would depend on batching.
    """
    throttle = Throttle(*ARRIVAL_ORDER, memory_ms)

    def process_batch(batch: MicroBatch) -> None:
        keyed_readings = batch.rows(READINGS).filter(HAS_DEDUP_KEYS)
        dedup_state = batch.kept(
            "recent", _to_dedup_state(keyed_readings).schema, "passed_ts"
        )
        duplicate_keys = materialize(
            _find_duplicate_candidates(keyed_readings, dedup_state)
        )
        candidates = materialize(
            join_dimension(keyed_readings, duplicate_keys, DEDUP_KEYS, "left_semi")
        )
        decisions = Ordering.of(candidates, DEDUP_KEYS, ARRIVAL_ORDER).fold(
            candidates, [throttle], duplicate_keys.dropna()
        )
        unique_readings = join_dimension(
            batch.rows(READINGS), duplicate_keys, DEDUP_KEYS, "left_anti"
        )
        deduplicated = batch.cache(
            decisions.filter("passed")
            .select(*READINGS.columns)
            .unionByName(unique_readings)
        )
        batch.append("passed", deduplicated)
        batch.keep(
            "recent",
            _to_dedup_state(deduplicated.filter(HAS_DEDUP_KEYS)),
            "passed_ts",
            batch.clock(READINGS) - memory_ms + 1,
        )

    return run_micro_batches(
        spark,
        [StreamInput(READINGS, readings)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def _to_dedup_state(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        *DEDUP_KEYS, "ingest_ts AS passed_ts", "record_id AS passed_id"
    )


def _find_duplicate_candidates(
    keyed_readings: DataFrame, dedup_state: DataFrame
) -> DataFrame:
    """Return the batch's keys that repeat or are already in state, each with its last emitted record, if any.

    Only these keys need to be evaluated in arrival order.
    """
    all_keys = keyed_readings.selectExpr(*DEDUP_KEYS, "true AS is_new").union(
        dedup_state.selectExpr(*DEDUP_KEYS, "false")
    )
    counts = aggregate_sparse(
        all_keys, DEDUP_KEYS, expr("count(*) AS count"), expr("max(is_new) AS is_new")
    )
    duplicate_keys = counts.filter("count > 1 AND is_new").select(*DEDUP_KEYS)
    return last_per_key(
        duplicate_keys.join(dedup_state, list(DEDUP_KEYS), "left"),
        DEDUP_KEYS,
        ["passed_ts"],
    )
