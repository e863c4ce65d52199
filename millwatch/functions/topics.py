"""Matching and parsing of broker topics of the form `site/<site>/asset/<asset>/<metric>`."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SENSOR_TOPICS = "site/+/asset/+/+"


def topic_matches(topic_col: str, pattern: str = SENSOR_TOPICS) -> Column:
    """Check whether a topic matches a subscription pattern. The `+` wildcard matches one level, which may be empty."""
    level_patterns = [
        "[^/]*" if level == "+" else re.escape(level) for level in pattern.split("/")
    ]
    return col(topic_col).rlike(r"\A" + "/".join(level_patterns) + r"\z")


def topic_levels(topic_col: str) -> dict[str, Column]:
    """Extract the site, asset and metric levels of a sensor topic, keyed by column name."""
    positions = {"topic_site": 2, "topic_asset": 4, "topic_metric": 5}
    return {
        name: expr(f"split_part({topic_col}, '/', {position})")
        for name, position in positions.items()
    }
