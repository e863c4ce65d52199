"""Device registry queries: current state, change history and data quality."""

import functools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import epoch_ms
from millwatch.jobs.registry import (
    build_asset_dimension,
    load_registry,
    restore_registry,
)
from millwatch.operators import registry_audit
from millwatch.operators.registry import (
    SETTING_COLUMNS,
    get_current_rows,
    denormalize_assets,
    build_state_history,
)
from millwatch.plans import sql
from millwatch.schemas import (
    ASSETS,
    BROKER_MESSAGES,
    CAPTURED_TABLES,
    ORGANIZATIONS,
    READINGS,
    REGISTRY_CHANGES,
    SITES,
    Table,
)
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.sizes import repartition_if_small
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import registry
from millwatch.streaming.replay import replay


def registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the exported assets, sites and organizations into one record per asset."""
    return denormalize_assets(
        *read_tables(spark, data_dir, ASSETS, SITES, ORGANIZATIONS)
    )


REGISTRY_RECORDS_SQL = f"""
    SELECT a.id AS asset_id, device_class, site_id, s.name AS site_name, location AS site_location,
           if(s.id IS NULL, NULL, coalesce(timezone, 'UTC')) AS site_timezone, o.name AS org_name, {sql.SETTINGS}
    FROM assets a LEFT JOIN sites s ON s.id = site_id LEFT JOIN organizations o ON o.id = org_id"""


def registry_current_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each asset after applying the full changelog."""
    columns = ["site_id", "name", "device_class", *SETTING_COLUMNS]
    history_df = build_state_history(
        *read_tables(spark, data_dir, ASSETS, REGISTRY_CHANGES), ASSETS, columns
    )
    return get_current_rows(history_df).selectExpr(
        "row_key AS asset_id", *columns, "lsn AS last_lsn"
    )


CURRENT_ASSETS_SQL = f"""
    SELECT row_key AS asset_id, {", ".join(sql.ASSET_FIELDS)}, lsn AS last_lsn FROM {sql.current(sql.ASSET_VERSIONS)}"""


def registry_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to an asset's thresholds or calibration, with the old and new values."""
    return registry_audit.find_setting_changes(
        read_table(spark, data_dir, REGISTRY_CHANGES)
    )


_ASSET_CHANGES = f"""(
    SELECT DISTINCT lsn, row_key AS asset_id, op, ts_ms,
           {sql.json_object("before_image")} AS old_row, {sql.json_object("after_image")} AS new_row
    FROM registry_changes WHERE source_table = 'assets')"""

SETTING_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT lsn, '{setting}' AS setting, asset_id, op, ts_ms,
               {sql.json_field("old_row", setting, "DOUBLE")} AS old_value,
               {sql.json_field("new_row", setting, "DOUBLE")} AS new_value
        FROM {_ASSET_CHANGES} WHERE old_value IS DISTINCT FROM new_value"""
    for setting in SETTING_COLUMNS
)


def asset_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 asset dimension, with one row per validity period of an asset's site and settings."""
    dimension_dir = create_scratch_folder(spark, "dimension")
    build_asset_dimension(spark, data_dir, dimension_dir)
    return VersionedTable(spark, dimension_dir).read()


_STATE_COLUMNS = "site_id, temp_threshold, vibration_threshold, calibration_constant"
ASSET_VERSION_HISTORY_SQL = f"""
    WITH turns AS (
        SELECT * FROM {sql.ASSET_VERSIONS}
        QUALIFY (present, {_STATE_COLUMNS}) IS DISTINCT FROM lag((present, {_STATE_COLUMNS})) OVER (PARTITION BY row_key ORDER BY ts_ms)
    ), periods AS (SELECT *, lead(ts_ms) OVER (PARTITION BY row_key ORDER BY ts_ms) AS valid_to_ms FROM turns)
    SELECT row_key AS asset_id, (row_number() OVER (PARTITION BY row_key ORDER BY ts_ms))::INTEGER AS version_no,
           if(lsn IS NULL, NULL, ts_ms) AS valid_from_ms, valid_to_ms, {_STATE_COLUMNS}
    FROM periods WHERE present"""


def changelog_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset changes whose before image indicates that an earlier change is missing."""
    return registry_audit.find_changelog_breaks(
        *read_tables(spark, data_dir, ASSETS, REGISTRY_CHANGES)
    )


def _state_struct_sql(json_expr: str) -> str:
    return f"row({', '.join(sql.json_field(json_expr, name, sql.ASSET_FIELDS[name]) for name in _STATE_COLUMNS.split(', '))})"


CHANGELOG_BREAKS_SQL = f"""
    WITH compared AS (
        SELECT c.*, lag(op <> 'd', 1, a.id IS NOT NULL) OVER log AS known,
               lag({_state_struct_sql("new_row")}, 1, row({_STATE_COLUMNS})) OVER log AS state
        FROM {_ASSET_CHANGES} c LEFT JOIN assets a ON a.id = c.asset_id
        WINDOW log AS (PARTITION BY asset_id ORDER BY ts_ms, lsn))
    SELECT lsn, asset_id, ts_ms,
           CASE WHEN op = 'c' AND known THEN 'already_exists' WHEN op <> 'c' AND NOT known THEN 'not_found'
                WHEN op <> 'c' AND state IS DISTINCT FROM {_state_struct_sql("old_row")} THEN 'state_differs' END AS problem
    FROM compared WHERE problem IS NOT NULL"""


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile telemetry with the registry to find unregistered devices, silent assets and device class conflicts."""
    return registry_audit.compute_coverage(
        *read_tables(spark, data_dir, READINGS, ASSETS)
    )


REGISTRY_COVERAGE_SQL = """
    SELECT coalesce(r.asset_id, a.id) AS asset_id,
           CASE WHEN count(record_id) = 0 THEN 'silent' WHEN count(a.id) = 0 THEN 'unregistered' ELSE 'reporting' END
               AS status,
           count(record_id) AS reading_count, min(ingest_ts) AS first_seen_ts, max(ingest_ts) AS last_seen_ts,
           count(*) FILTER (r.device_class <> a.device_class) AS class_conflict_count
    FROM (SELECT * FROM telemetry_raw WHERE asset_id IS NOT NULL) r FULL JOIN assets a ON a.id = r.asset_id
    GROUP BY 1"""


def topic_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages from misconfigured devices, where the topic does not match the payload or registered site."""
    messages_df, assets_df = read_tables(spark, data_dir, BROKER_MESSAGES, ASSETS)
    return registry_audit.find_topic_mismatches(
        repartition_if_small(messages_df, "message_id"), assets_df
    )


TOPIC_MISMATCHES_SQL = f"""
    SELECT message_id, levels[2] AS topic_site, levels[4] AS topic_asset, levels[5] AS topic_metric,
           coalesce(a.site_id::VARCHAR <> topic_site, false) AS site_differs,
           coalesce(asset_id <> topic_asset, false) AS asset_differs,
           coalesce(metric_name <> topic_metric, false) AS metric_differs
    FROM (SELECT *, string_split(topic, '/') AS levels FROM {sql.BROKER_MESSAGES} WHERE {sql.SENSOR_TOPIC})
    LEFT JOIN assets a ON a.id = levels[4]
    WHERE site_differs OR asset_differs OR metric_differs"""


def registry_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five relational tables and report dangling foreign keys, defaulted values and empty outage intervals."""
    output_dir = create_scratch_folder(spark, "registry")
    load_registry(spark, data_dir, output_dir)
    return VersionedTable(spark, f"{output_dir}/findings").read()


_QUALITY_CHECKS = [
    ("sites", "org_id", "no_parent", "IS NULL"),
    (
        "sites",
        "org_id",
        "unknown_parent",
        "IS NOT NULL AND org_id NOT IN (SELECT id FROM organizations)",
    ),
    ("sites", "timezone", "defaulted", "IS NULL"),
    ("assets", "site_id", "no_parent", "IS NULL"),
    (
        "assets",
        "site_id",
        "unknown_parent",
        "IS NOT NULL AND site_id NOT IN (SELECT id FROM sites)",
    ),
    ("assets", "temp_threshold", "defaulted", "IS NULL"),
    ("assets", "vibration_threshold", "defaulted", "IS NULL"),
    ("assets", "calibration_constant", "defaulted", "IS NULL"),
    ("planned_outages", "asset_id", "no_parent", "IS NULL"),
    (
        "planned_outages",
        "asset_id",
        "unknown_parent",
        "IS NOT NULL AND asset_id NOT IN (SELECT id FROM assets)",
    ),
    ("planned_outages", "end_time", "empty_interval", "<= start_time"),
    ("alerts_history", "asset_id", "no_parent", "IS NULL"),
    (
        "alerts_history",
        "asset_id",
        "unknown_parent",
        "IS NOT NULL AND asset_id NOT IN (SELECT id FROM assets)",
    ),
    ("alerts_history", "severity", "defaulted", "IS NULL"),
]
REGISTRY_FINDINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, id::VARCHAR AS row_key, '{column}' AS column_name, '{problem}' AS problem
        FROM {table} WHERE {column} {condition}"""
    for table, column, problem, condition in _QUALITY_CHECKS
)


def registry_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full changelog into the four registry replicas and return a summary of each row."""
    output_dir = replay(
        registry.run_sync, spark, data_dir, changes=REGISTRY_CHANGES, registry=data_dir
    )
    summary_dfs = [
        registry.read_replica(spark, output_dir, table).selectExpr(
            f"'{table.name}' AS source_table",
            "row_key",
            f"{'name' if 'name' in table.columns else 'description'} AS label",
            f"string({next(iter(table.parents), 'NULL')}) AS parent_key",
            f"double({'calibration_constant' if table == ASSETS else 'NULL'}) AS calibration_constant",
            f"unix_millis({'end_time' if 'end_time' in table.columns else 'timestamp(NULL)'}) AS end_ms",
            "last_lsn",
        )
        for table in CAPTURED_TABLES
    ]
    return functools.reduce(DataFrame.union, summary_dfs)


SYNCED_REGISTRY_SQL = f"""
    SELECT 'organizations' AS source_table, row_key, name AS label, NULL::VARCHAR AS parent_key,
           NULL::DOUBLE AS calibration_constant, NULL::BIGINT AS end_ms, lsn AS last_lsn
    FROM {sql.current(sql.ORGANIZATION_VERSIONS)}
    UNION ALL SELECT 'sites', row_key, name, org_id::VARCHAR, NULL, NULL, lsn FROM {sql.current(sql.SITE_VERSIONS)}
    UNION ALL SELECT 'assets', row_key, name, site_id::VARCHAR, calibration_constant, NULL, lsn
    FROM {sql.current(sql.ASSET_VERSIONS)}
    UNION ALL SELECT 'planned_outages', row_key, description, asset_id, NULL, end_time // 1000, lsn
    FROM {sql.current(sql.OUTAGE_VERSIONS)}"""


def registry_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized record for each asset after streaming the full changelog."""
    output_dir = replay(
        registry.run_records,
        spark,
        data_dir,
        changes=REGISTRY_CHANGES,
        registry=data_dir,
    )
    return (
        VersionedTable(spark, f"{output_dir}/records")
        .read()
        .drop("device_class", "site_timezone")
    )


CURRENT_RECORDS_SQL = f"""
    SELECT a.row_key AS asset_id, site_id, s.name AS site_name, location AS site_location, o.name AS org_name,
           {sql.SETTINGS}
    FROM {sql.current(sql.ASSET_VERSIONS)} a
    LEFT JOIN {sql.current(sql.SITE_VERSIONS)} s ON s.row_key = site_id::VARCHAR
    LEFT JOIN {sql.current(sql.ORGANIZATION_VERSIONS)} o ON o.row_key = org_id::VARCHAR"""


def registry_point_in_time(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 31, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the union of the four registry tables as of `moment`. Columns missing from a source table are null."""
    output_dir = create_scratch_folder(spark, "restored")
    restore_registry(spark, data_dir, output_dir, epoch_ms(moment))
    snapshot_dfs = [
        VersionedTable(spark, f"{output_dir}/{table.name}")
        .read()
        .selectExpr("*", f"'{table.name}' AS source_table")
        for table in CAPTURED_TABLES
    ]
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), snapshot_dfs
    ).selectExpr(
        *[
            "source_table",
            "row_key",
            "last_lsn",
            "name",
            "org_id",
            "location",
            "timezone",
            "site_id",
            "device_class",
        ],
        *SETTING_COLUMNS,
        "asset_id",
        "unix_millis(start_time) AS start_ms",
        "unix_millis(end_time) AS end_ms",
        "description",
        "unix_millis(created_at) AS created_ms",
        "unix_millis(updated_at) AS updated_ms",
    )


def _point_in_time_sql(table: Table) -> str:
    """Build SQL for a table's snapshot at the default point in time, with timestamps in epoch microseconds."""
    columns = {name: dtype for name, dtype in table.columns.items() if name != "id"}
    duckdb_types = {
        "string": "VARCHAR",
        "bigint": "BIGINT",
        "double": "DOUBLE",
        "timestamp": "BIGINT",
    }
    export_exprs = [
        f"epoch_us({name}) AS {name}" if dtype == "timestamp" else name
        for name, dtype in columns.items()
    ]
    history_sql = sql.versions(
        table.name,
        {name: duckdb_types[dtype] for name, dtype in columns.items()},
        ", ".join(export_exprs),
    )
    as_of_sql = f"(SELECT * FROM {history_sql} WHERE ts_ms <= epoch_ms(TIMESTAMP '2025-03-31 12:00:00'))"
    return f"SELECT '{table.name}' AS source_table, * FROM {sql.current(as_of_sql)}"


RESTORED_REGISTRY_SQL = f"""
    SELECT source_table, row_key, lsn AS last_lsn, name, org_id, location, timezone, site_id, device_class,
           {", ".join(SETTING_COLUMNS)}, asset_id, floor(start_time / 1000)::BIGINT AS start_ms,
           floor(end_time / 1000)::BIGINT AS end_ms, description, floor(created_at / 1000)::BIGINT AS created_ms,
           floor(updated_at / 1000)::BIGINT AS updated_ms
    FROM ({" UNION ALL BY NAME ".join(map(_point_in_time_sql, CAPTURED_TABLES))})"""
