"""Replay of the backlog that gateways queued during network outages.

Outputs: the append logs `sent` and `acks`, and the versioned table `queue` with the pending entries.
Each stage reads the persisted output of the previous stage, so the next run can resume an interrupted one.
"""

from pyspark.sql import SparkSession

from millwatch.constants import BACKLOG_BATCH_SIZE
from millwatch.operators.backlog import assign_batches, get_pending_entries
from millwatch.schemas import GATEWAY_ACKS, GATEWAY_QUEUE
from millwatch.sources.logs import AppendLog
from millwatch.sources.tables import read_tables
from millwatch.sources.versioned import VersionedTable


def replay_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str,
    batch_size: int = BACKLOG_BATCH_SIZE,
) -> None:
    """Send each gateway's unacknowledged entries in FIFO order, then acknowledge and dequeue them."""
    sent_log = AppendLog(spark, f"{output}/sent")
    ack_log = AppendLog(spark, f"{output}/acks")
    queue_table = VersionedTable(spark, f"{output}/queue")
    _acknowledge(sent_log, ack_log)

    uploaded_df, acks_df = read_tables(spark, data_dir, GATEWAY_QUEUE, GATEWAY_ACKS)
    if ack_log.batches():
        acks_df = acks_df.unionByName(ack_log.read())
    queue_table.merge(
        uploaded_df,
        lambda existing_df, new_df: get_pending_entries(
            existing_df.unionByName(new_df), acks_df
        ),
    )

    pending_df = queue_table.read()
    if sent_log.batches() and pending_df.isEmpty():
        return
    sent_log.append(
        assign_batches(
            pending_df, sent_log.read() if sent_log.batches() else None, batch_size
        ),
        sent_log.next_batch(),
    )
    _acknowledge(sent_log, ack_log)
    queue_table.replace(get_pending_entries(pending_df, ack_log.read()))


def _acknowledge(sent_log: AppendLog, ack_log: AppendLog) -> None:
    for batch_id in sorted(set(sent_log.batches()).difference(ack_log.batches())):
        acks_df = sent_log.read(batch_id).selectExpr(
            "gateway_id", "id AS queue_id", "unix_millis(now()) AS acked_at"
        )
        ack_log.append(acks_df, batch_id)
