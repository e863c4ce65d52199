"""Gateway queues that buffer messages while the connection is down."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from millwatch.algorithms.ordering import Ordering
from millwatch.constants import BACKLOG_BATCH_SIZE

ENTRY_KEYS = ["gateway_id", "id"]


def get_pending_entries(queue: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the distinct unacknowledged queue entries."""
    return queue.distinct().join(_get_acknowledged_keys(acks), ENTRY_KEYS, "left_anti")


def get_next_batches(
    pending: DataFrame, batch_size: int = BACKLOG_BATCH_SIZE
) -> DataFrame:
    """Return each gateway's next batch of entries, with `batch_position` assigned in FIFO order."""
    # Spark applies the rank limit per input partition first, so a long queue is never shuffled in full to one task.
    position = row_number().over(Window.partitionBy("gateway_id").orderBy("id"))
    return pending.withColumn("batch_position", position).filter(
        f"batch_position <= {batch_size}"
    )


def summarize_backlog(
    queue: DataFrame, acks: DataFrame, batch_size: int = BACKLOG_BATCH_SIZE
) -> DataFrame:
    """Return each gateway's queued and pending counts, oldest pending timestamp and the ID range of its next batch."""
    entries = queue.groupBy(*ENTRY_KEYS).agg(expr("min(created_at) AS created_at"))
    with_acks = entries.join(
        _get_acknowledged_keys(acks).selectExpr("*", "true AS acknowledged"),
        ENTRY_KEYS,
        "left",
    )
    is_pending = "acknowledged IS NULL"
    totals = with_acks.groupBy("gateway_id").agg(
        expr("count(*) AS queued_count"),
        expr(f"count_if({is_pending}) AS pending_count"),
        expr(f"min(created_at) FILTER (WHERE {is_pending}) AS oldest_pending_ts"),
    )
    next_batches = get_next_batches(with_acks.filter(is_pending), batch_size).groupBy(
        "gateway_id"
    )
    id_ranges = next_batches.agg(
        expr("min(id) AS next_first_id"), expr("max(id) AS next_last_id")
    )
    return totals.join(id_ranges, "gateway_id", "left")


def assign_batches(
    pending: DataFrame,
    sent: DataFrame | None = None,
    batch_size: int = BACKLOG_BATCH_SIZE,
) -> DataFrame:
    """Add `batch_no` and `batch_position` in FIFO order, continuing from each gateway's last batch in `sent`."""
    offsets = None
    if sent is not None:
        offsets = sent.groupBy("gateway_id").agg(
            expr(f"max(batch_no) * {batch_size} AS ahead")
        )
    ranked = Ordering.of(pending, ["gateway_id"], ["id"]).preceding(
        pending, sums={"ahead": "1L"}, seed=offsets
    )
    return ranked.selectExpr(
        *pending.columns,
        f"coalesce(ahead, 0) DIV {batch_size} + 1 AS batch_no",
        f"int(coalesce(ahead, 0) % {batch_size} + 1) AS batch_position",
    )


def _get_acknowledged_keys(acks: DataFrame) -> DataFrame:
    return acks.selectExpr("gateway_id", "queue_id AS id").distinct()
