"""Alert storm suppression: page once, then suppress repeat alerts for a fixed cooldown period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import last_per_key
from millwatch.algorithms.throttle import Throttle
from millwatch.constants import COOLDOWN_MS

ASSET_RULE_KEYS = ("asset_id", "rule_id")


@dataclass(frozen=True)
class AlertThrottler:
    """Pages once per key and cooldown period (`quiet_ms`), processing alerts ordered by `time` and `alert_id`.

    The cooldown starts at the page. Suppressed alerts do not extend it, so a persistent fault keeps paging.
    """

    time: str
    alert_id: str
    keys: Sequence[str] = ASSET_RULE_KEYS
    quiet_ms: int = COOLDOWN_MS

    def decide(
        self, alerts: DataFrame, previous_pages: DataFrame | None = None
    ) -> DataFrame:
        """Add `paged` and the `page_id` of the page covering each alert. `previous_pages` comes from `last_pages`."""
        ordering = Ordering.of(alerts, self.keys, [self.time, self.alert_id])
        decisions = ordering.fold(
            alerts, [Throttle(self.time, self.alert_id, self.quiet_ms)], previous_pages
        )
        return decisions.selectExpr(
            *alerts.columns, "passed AS paged", "passed_id AS page_id"
        )

    def last_pages(
        self, decisions: DataFrame, previous_pages: DataFrame | None, now_ms: int
    ) -> DataFrame:
        """Return the latest page per key still in cooldown at `now_ms`, which is the only state later decisions need."""
        page_columns = f"{self.time} AS passed_ts", f"{self.alert_id} AS passed_id"
        pages = decisions.filter("paged").selectExpr(*self.keys, *page_columns)
        all_pages = (
            pages if previous_pages is None else pages.unionByName(previous_pages)
        )
        return last_per_key(
            all_pages.filter(f"passed_ts > {now_ms - self.quiet_ms}"),
            self.keys,
            ["passed_ts"],
        )

    def tally(self, decisions: DataFrame) -> DataFrame:
        """Return `page_count`, `suppressed_count` and `last_page_ms` per key."""
        return decisions.groupBy(*self.keys).agg(
            expr("count_if(paged) AS page_count"),
            expr("count_if(NOT paged) AS suppressed_count"),
            expr(f"max({self.time}) FILTER (WHERE paged) AS last_page_ms"),
        )
