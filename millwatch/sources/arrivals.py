"""Split an archived table into incremental loads by arrival time."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Arrivals(NamedTuple):
    """A table's row count and its earliest and latest arrival times."""

    count: int
    first_ms: int
    last_ms: int

    @classmethod
    def of(cls, df: DataFrame, arrival_col: str) -> "Arrivals":
        return cls(
            *[
                stat or 0
                for stat in df.agg(
                    F.count("*"), F.min(arrival_col), F.max(arrival_col)
                ).first()
            ]
        )

    def starts(self, num_loads: int) -> range:
        """Return the start times of `num_loads` intervals of equal duration."""
        interval_ms = (self.last_ms - self.first_ms) // num_loads + 1
        return range(
            self.first_ms, self.first_ms + num_loads * interval_ms, interval_ms
        )


def split_into_loads(
    df: DataFrame, num_loads: int, arrival_col: str = "ingest_ts"
) -> list[DataFrame]:
    """Split a table into consecutive loads using range filters that are pushed down to the scan."""
    start_times = Arrivals.of(df, arrival_col).starts(num_loads)
    return [
        df.filter(
            f"{arrival_col} >= {start} AND {arrival_col} < {start + start_times.step}"
        )
        for start in start_times
    ]
