"""Hourly batch job: compact the lake and append a wear score for each new reading to the scores table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from millwatch.constants import MAX_FILE_BYTES
from millwatch.functions.scores import wear_score
from millwatch.jobs.compaction import TARGET_FILE_SIZE_RATIO, compact
from millwatch.sources.catalog import BATCH_COLUMN, refresh_and_read
from millwatch.sources.sizes import estimate_tasks_to_fit_memory
from millwatch.sources.versioned import Version, VersionedTable, partition_of


def compact_and_score(
    spark: SparkSession, lake: str, scores: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Compact a lake, then score its unscored readings and append them to the scores table."""
    table = VersionedTable(spark, lake)
    scores_version = VersionedTable(spark, scores).latest()
    before = table.latest()
    after = compact(
        table, max_file_bytes, settled=scores_version.notes.get("compact_segments", ())
    )
    no_concurrent_commits = after.number <= before.number + 1
    score_wear(
        spark,
        lake,
        scores,
        notes={
            "compact_segments": (
                after.segments if no_concurrent_commits else before.segments
            )
        },
    )


def score_wear(
    spark: SparkSession, lake: str, scores: str, *, notes: dict | None = None
) -> None:
    """Append a lake's unscored readings to the scores table, with their `predictive_wear_score`.

    Only segments added since the last run are read. Compaction can rewrite old rows into these segments, so they are
    checked against the existing scores in the same partitions.
    """
    source = VersionedTable(spark, lake)
    lake_version = source.latest()
    target = VersionedTable(spark, scores, lake_version.partition_by)
    scores_version = target.latest()
    new_segments = sorted(
        set(lake_version.segments).difference(
            scores_version.notes.get("lake_segments", ())
        )
    )
    if scores_version.number and not new_segments:
        return
    if score_segments := scores_version.segments_in(
        set(map(partition_of, new_segments))
    ):
        new_scores = _find_unscored_readings(
            source,
            lake_version,
            new_segments,
            target.read(scores_version, score_segments),
        )
    else:
        new_scores = _new_scores(source.read(lake_version, new_segments), None)
    target.append(
        new_scores,
        {"scoring": scores_version.number},
        {"lake_segments": lake_version.segments, **(notes or {})},
    )


def scoring_coverage(spark: SparkSession, lake: str, scores: str) -> DataFrame:
    """Return the row count, scored row count and mean wear score for each lake partition."""
    table = VersionedTable(spark, lake)
    partition_column = table.latest().partition_by
    scored = (
        VersionedTable(spark, scores)
        .read()
        .select(partition_column, "predictive_wear_score")
    )
    return (
        table.read()
        .selectExpr(partition_column, "true AS stored")
        .unionByName(scored, allowMissingColumns=True)
        .groupBy(partition_column)
        .agg(
            expr("count(stored) AS row_count"),
            expr("count(predictive_wear_score) AS scored_count"),
            expr("avg(predictive_wear_score) AS mean_wear_score"),
        )
    )


def compact_and_score_in_catalog(
    spark: SparkSession, lake: str, scores: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Run the hourly job on tables named `catalog.database.table`. Iceberg lakes are compacted by `rewrite_data_files`.

    For a lake written by a stream, only the batches with fewer scores than rows are read.
    """
    is_iceberg = "col_name = 'Provider' AND lower(data_type) = 'iceberg'"
    if (
        not spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [lake])
        .filter(is_iceberg)
        .isEmpty()
    ):
        catalog, _, table = lake.partition(".")
        target_bytes = int(max_file_bytes * TARGET_FILE_SIZE_RATIO)
        options = f"map('target-file-size-bytes', '{target_bytes}', 'max-file-size-bytes', '{max_file_bytes}')"
        spark.sql(
            f"CALL {catalog}.system.rewrite_data_files(table => '{table}', options => {options})"
        )
    readings = refresh_and_read(spark, lake)
    scored = (
        refresh_and_read(spark, scores) if spark.catalog.tableExists(scores) else None
    )
    partition_columns = [BATCH_COLUMN] if BATCH_COLUMN in readings.columns else None
    if partition_columns and scored is not None:
        pending_batches = (
            readings.groupBy(BATCH_COLUMN)
            .count()
            .subtract(scored.groupBy(BATCH_COLUMN).count())
        )
        is_pending = col(BATCH_COLUMN).isin(
            [row[BATCH_COLUMN] for row in pending_batches.collect()]
        )
        readings = readings.filter(is_pending)
        scored = scored.filter(is_pending)
    _new_scores(readings, scored).write.saveAsTable(
        scores, mode="append", partitionBy=partition_columns
    )


def _find_unscored_readings(
    lake: VersionedTable, version: Version, segments: list[str], scored: DataFrame
) -> DataFrame:
    """Find and score unscored readings. Ids are compared first so only partly scored segments need a full-row join."""
    lake_ids = lake.read_by_segment(segments, "record_id")
    scored_ids = scored.select("record_id")
    if num_tasks := estimate_tasks_to_fit_memory(lake_ids):
        lake_ids = lake_ids.repartition(num_tasks, "record_id")
        scored_ids = scored_ids.repartition(num_tasks, "record_id")
    flagged = lake_ids.join(
        scored_ids.distinct().withColumn("is_scored", lit(True)), "record_id", "left"
    )
    counts = flagged.groupBy("segment").agg(count("is_scored"), count("*")).collect()
    segments_with_scores = {segment for segment, num_scored, _ in counts if num_scored}
    unscored = lake.read(
        version,
        [segment for segment in segments if segment not in segments_with_scores],
    )
    partly_scored = lake.read(
        version,
        [segment for segment, num_scored, total in counts if 0 < num_scored < total],
    )
    return _new_scores(unscored, None).unionByName(_new_scores(partly_scored, scored))


def _new_scores(readings: DataFrame, scored: DataFrame | None) -> DataFrame:
    unscored = (
        readings if scored is None else readings.join(scored, "record_id", "left_anti")
    )
    return unscored.withColumn("predictive_wear_score", wear_score())
