"""Data quality checks of the registry against its constraints, its CDC log and device telemetry."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.constants import MIN_TIMESTAMP_MS
from millwatch.functions.topics import topic_levels, topic_matches
from millwatch.operators.decoding import with_json_fields
from millwatch.operators.registry import (
    ASSET_STATE_COLUMNS,
    COMMIT_ORDER,
    SETTING_COLUMNS,
    filter_changes_by_table,
)
from millwatch.schemas import ASSETS, PLANNED_OUTAGES, Table


def find_setting_changes(changes: DataFrame) -> DataFrame:
    """Return one row per CDC event and changed setting. Inserts and deletes are compared against null."""
    stack_args = ", ".join(
        f"'{name}', old_{name}, new_{name}" for name in SETTING_COLUMNS
    )
    return (
        _with_before_after_images(changes)
        .selectExpr(
            "*",
            f"stack({len(SETTING_COLUMNS)}, {stack_args}) AS (setting, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select("lsn", "setting", "asset_id", "op", "ts_ms", "old_value", "new_value")
    )


def find_changelog_breaks(assets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return CDC events that are inconsistent with the asset's previous state, which indicates a lost event."""

    def build_state(prefix: str) -> str:
        return f"struct({', '.join(f'{prefix}{name} AS {name}' for name in ASSET_STATE_COLUMNS)})"

    decoded_changes = _with_before_after_images(changes)
    snapshot = assets.selectExpr(
        "id AS asset_id",
        f"struct({MIN_TIMESTAMP_MS}L AS ts_ms, 0L AS lsn, true AS present, {build_state('')} AS state) AS known",
    )
    after_state = (
        f"struct(ts_ms, lsn, op <> 'd' AS present, {build_state('new_')} AS state)"
    )
    problem = f"""CASE WHEN op = 'c' THEN if(known.present, 'already_exists', NULL)
                       WHEN known.present IS NOT TRUE THEN 'not_found'
                       WHEN NOT known.state <=> {build_state("old_")} THEN 'state_differs' END"""
    raw_changes = filter_changes_by_table(changes, ASSETS).withColumnRenamed(
        "row_key", "asset_id"
    )
    return (
        Ordering.of(raw_changes, ["asset_id"], COMMIT_ORDER)
        .preceding(decoded_changes, maxima={"known": after_state}, seed=snapshot)
        .selectExpr("lsn", "asset_id", "ts_ms", f"{problem} AS problem")
        .filter("problem IS NOT NULL")
    )


def compute_coverage(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Classify each asset in either input as 'reporting', 'silent' or 'unregistered', and summarize its readings."""
    reading_stats = (
        readings.filter("asset_id IS NOT NULL")
        .groupBy("asset_id", "device_class")
        .agg(
            expr("count(*) AS sent"),
            expr("min(ingest_ts) AS first_ts"),
            expr("max(ingest_ts) AS last_ts"),
        )
    )
    status = """CASE WHEN count(sent) = 0 THEN 'silent'
                     WHEN count(registered) = 0 THEN 'unregistered' ELSE 'reporting' END"""
    registered = assets.selectExpr(
        "id AS asset_id", "device_class AS registered_class", "true AS registered"
    )
    return (
        reading_stats.join(registered, "asset_id", "full")
        .groupBy("asset_id")
        .agg(
            expr(f"{status} AS status"),
            expr("coalesce(sum(sent), 0L) AS reading_count"),
            expr("min(first_ts) AS first_seen_ts"),
            expr("max(last_ts) AS last_seen_ts"),
            expr(
                "sum(if(device_class <> registered_class, sent, 0L)) AS class_conflict_count"
            ),
        )
    )


def find_topic_mismatches(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Return sensor messages whose topic does not match their payload or their asset's registered site."""
    levels = topic_levels("topic")
    registered = assets.selectExpr(
        "id AS topic_asset", "string(site_id) AS registered_site"
    )
    enriched = join_dimension(
        messages.filter(topic_matches("topic")).withColumns(levels),
        registered,
        ["topic_asset"],
    )
    return (
        with_json_fields(enriched, {"asset_id": "string", "metric_name": "string"})
        .selectExpr(
            "message_id",
            *levels,
            "(registered_site <> topic_site) IS TRUE AS site_differs",
            "(asset_id <> topic_asset) IS TRUE AS asset_differs",
            "(metric_name <> topic_metric) IS TRUE AS metric_differs",
        )
        .filter("site_differs OR asset_differs OR metric_differs")
    )


def find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return ids that are duplicated or have a null in a required column, with the `problem`."""
    has_null = " OR ".join(f"{name} IS NULL" for name in table.required)
    problem = f"CASE WHEN any({has_null}) THEN 'missing_value' WHEN count(*) > 1 THEN 'repeated_key' END AS problem"
    violations = df.groupBy("id").agg(expr(problem)).filter("problem IS NOT NULL")
    return violations.selectExpr(
        f"'{table.name}' AS source_table", "string(id) AS row_key", "problem"
    )


def find_quality_issues(
    df: DataFrame, table: Table, parents: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per null or dangling foreign key, defaulted value and empty outage interval.

    `parents` maps the name of each table referenced by a foreign key to its DataFrame.
    """
    checks = {name: f"if({name} IS NULL, 'defaulted', NULL)" for name in table.defaults}
    if table == PLANNED_OUTAGES:
        checks["end_time"] = "if(end_time <= start_time, 'empty_interval', NULL)"
    for name, parent in table.parents.items():
        df = join_dimension(
            df,
            parents[parent].selectExpr(f"id AS {name}", f"true AS has_{name}"),
            [name],
        )
        checks[name] = (
            f"CASE WHEN {name} IS NULL THEN 'no_parent' WHEN has_{name} IS NULL THEN 'unknown_parent' END"
        )
    map_args = ", ".join(f"'{name}', {check}" for name, check in checks.items())
    return df.selectExpr(
        f"'{table.name}' AS source_table",
        "string(id) AS row_key",
        f"explode(cast(map({map_args}) AS map<string, string>)) AS (column_name, problem)",
    ).filter("problem IS NOT NULL")


def _with_before_after_images(changes: DataFrame) -> DataFrame:
    """Deduplicate asset CDC events, with before and after images decoded into `old_<column>` and `new_<column>`."""

    def decode_image(df: DataFrame, image_spec: tuple[str, str]) -> DataFrame:
        prefix, image_col = image_spec
        keys = {prefix + name: name for name in ASSET_STATE_COLUMNS}
        return with_json_fields(
            df,
            {column: ASSETS.columns[name] for column, name in keys.items()},
            keys,
            image_col,
        )

    image_cols = {"old_": "before_image", "new_": "after_image"}
    decoded = functools.reduce(
        decode_image, image_cols.items(), filter_changes_by_table(changes, ASSETS)
    )
    return (
        decoded.drop("document", *image_cols.values())
        .withColumnRenamed("row_key", "asset_id")
        .distinct()
    )
