"""Tests for streams that do not block on registry updates, and for reading their output while they run."""

import json
import re

import pytest
from millwatch.jobs.hot_store import dashboard
from millwatch.jobs.scoring import compact_and_score_in_catalog
from millwatch.schemas import READING_FIELDS
from millwatch.sources.catalog import refresh_and_read
from millwatch.streaming import lake_ingest
from tests.building import make_asset, make_change, reading
from tests.comparing import values
from tests.failing import crash_before_publishing
from tests.running import StreamingJobRunner


def test_catalog_tables_reflect_registry_changes_and_store_readings_and_scores_once(
    beyond_broadcast, tmp_path, plant
):
    spark = beyond_broadcast
    tables = ("streamed.lake", "streamed.scores")
    spark.sql(f"CREATE SCHEMA streamed LOCATION '{tmp_path}/streamed'")
    job = StreamingJobRunner(
        spark,
        tmp_path,
        lake_ingest.run_into_catalog,
        registry=plant,
        table=tables[0],
        table_format="parquet",
    )
    job.feed(readings=[reading(0, 1.0), reading(1, None)], changes=[])
    compact_and_score_in_catalog(spark, *tables)
    with crash_before_publishing("carried/0000000001"):
        job.feed(
            readings=[reading(9, 1.0)],
            changes=[make_change(9, "u", make_asset(calibration_constant=5.0))],
        )
    compact_and_score_in_catalog(spark, *tables)
    job.feed(readings=[reading(10, 0.5)])
    compact_and_score_in_catalog(spark, *tables)

    lake_df, scores_df = (refresh_and_read(spark, table) for table in tables)
    assert values(lake_df, "value", "ingest_ts") == [2.0, 5.0, 2.5]
    assert values(scores_df, "predictive_wear_score", "ingest_ts") == [0.05, 0.85, 0.05]
    assert values(job.log("quarantine"), "reason") == ["no_finite_value"]
