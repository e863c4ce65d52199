"""Device registry history, built from a snapshot export and the CDC log.

A state history has one row per version of a registry row: `row_key`, `ts_ms`, `lsn`, `present` and the table's
columns. Snapshot rows sort first and have a null `lsn`. Deletes are tombstones with `present` set to false.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import last_per_key
from millwatch.constants import MIN_TIMESTAMP_MS, DEFAULT_SETTINGS, MAX_TIMESTAMP_MS
from millwatch.operators.decoding import with_json_fields
from millwatch.schemas import SITES, Table

COMMIT_ORDER = ("ts_ms", "lsn")
SETTING_COLUMNS = tuple(DEFAULT_SETTINGS)

# Asset and site columns required for enrichment.
ASSET_STATE_COLUMNS = ("site_id", *SETTING_COLUMNS)
SITE_STATE_COLUMNS = ("name", "location")


def with_defaults(
    df: DataFrame, defaults: dict[str, object] = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill nulls with defaults, skipping columns that are not in `df`. Zero and NaN are preserved."""
    return df.withColumns(
        {
            name: coalesce(name, lit(default))
            for name, default in defaults.items()
            if name in df.columns
        }
    )


def states_from_export(export: DataFrame, columns: Iterable[str]) -> DataFrame:
    return export.selectExpr(
        "string(id) AS row_key",
        f"{MIN_TIMESTAMP_MS}L AS ts_ms",
        "bigint(NULL) AS lsn",
        "true AS present",
        *columns,
    )


def states_from_changes(
    changes: DataFrame, table: Table, columns: Iterable[str]
) -> DataFrame:
    """Return the row state after each change to `table`. Unparseable fields are null and are never forward-filled."""
    images = filter_changes_by_table(changes, table).withColumn(
        "after_image", expr("if(op = 'd', NULL, after_image)")
    )
    decoded = with_json_fields(
        images, {name: table.columns[name] for name in columns}, text="after_image"
    )
    return decoded.selectExpr(
        "row_key", "ts_ms", "lsn", "op <> 'd' AS present", *columns
    )


def filter_changes_by_table(changes: DataFrame, table: Table) -> DataFrame:
    return changes.filter(f"source_table = '{table.name}'")


def build_state_history(
    export: DataFrame, changes: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    return states_from_export(export, columns).unionByName(
        states_from_changes(changes, table, columns)
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per key. Tombstones are kept so replaying an older change cannot restore the row."""
    return last_per_key(states, ["row_key"], COMMIT_ORDER)


def get_current_rows(states: DataFrame) -> DataFrame:
    return get_latest_states(states).filter("present")


def get_effective_states(
    states: DataFrame, since_ms: int = MIN_TIMESTAMP_MS
) -> DataFrame:
    """Return the states in effect at or after `since_ms`, keeping only the latest per key and millisecond."""
    bucketed = states.withColumn("_slot", expr(f"greatest(ts_ms, {since_ms}L)"))
    return last_per_key(bucketed, ["row_key", "_slot"], COMMIT_ORDER).drop("_slot")


def build_validity_periods(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history from effective states, merging consecutive versions with the same `columns`.

    Each period in which a row existed has `row_key`, `version_no`, `valid_from_ms` and an exclusive `valid_to_ms`.
    Open bounds are `MIN_TIMESTAMP_MS` and `MAX_TIMESTAMP_MS`. Each state change closes the previous period, and a
    sentinel row closes the last one.
    """
    sentinels = (
        states.select("row_key")
        .distinct()
        .selectExpr("row_key", f"{MAX_TIMESTAMP_MS}L AS ts_ms")
    )
    events = states.selectExpr(
        "row_key", "ts_ms", f"if(present, struct({', '.join(columns)}), NULL) AS state"
    )
    ordering = Ordering.of(events, ["row_key"], ["ts_ms"])
    with_previous = ordering.preceding(
        events.unionByName(sentinels, allowMissingColumns=True),
        maxima={"previous": "struct(ts_ms, state)"},
    )
    transitions = ordering.preceding(
        with_previous.filter("NOT state <=> previous.state"),
        maxima={"opened_ms": "ts_ms"},
        sums={"version_no": "int(state IS NOT NULL)"},
    )
    return transitions.filter("previous.state IS NOT NULL").selectExpr(
        "row_key",
        "int(version_no) AS version_no",
        "opened_ms AS valid_from_ms",
        "ts_ms AS valid_to_ms",
        "previous.state.*",
    )


def with_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `site_name` and `site_location` by joining on `site_id`. Both are null for unknown sites."""
    site_lookup = sites.selectExpr(
        "id AS site_id", "name AS site_name", "location AS site_location"
    )
    return join_dimension(df, site_lookup, ["site_id"])


def denormalize_assets(
    assets: DataFrame, sites: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Return one row per asset with its site, organization and settings, with defaults applied."""
    org_lookup = organizations.selectExpr("id AS org_id", "name AS org_name")
    site_lookup = join_dimension(
        with_defaults(sites, SITES.defaults), org_lookup, ["org_id"]
    ).selectExpr(
        "id AS site_id",
        "name AS site_name",
        "location AS site_location",
        "timezone AS site_timezone",
        "org_name",
    )
    enriched = join_dimension(with_defaults(assets), site_lookup, ["site_id"])
    return enriched.selectExpr(
        "id AS asset_id", "device_class", *site_lookup.columns, *SETTING_COLUMNS
    )
