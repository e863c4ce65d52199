"""Tests that vectorized recurrences match reference loops regardless of batch and slice boundaries."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.algorithms import runs
from millwatch.algorithms.throttle import Throttle
from tests.loops import reference_ewma, reference_throttle

VALUE_LISTS = st.lists(
    st.integers(-100_000, 100_000).map(lambda hundredths: hundredths / 100),
    min_size=1,
    max_size=60,
)
TIMESTAMP_LISTS = st.lists(st.integers(0, 90), min_size=1, max_size=60).map(sorted)
LENGTHS = st.integers(1, 12)
FACTORS = st.sampled_from([0.02, 0.05, 0.1, 0.7, 1.0])

deterministic = settings(deadline=None, derandomize=True, database=None)


def run_sliced_scan(
    recurrence, columns: dict, slice_size: int, batch_size: int
) -> dict[str, list]:
    """Run a three-stage prefix scan for one key: summarize slices, propagate state between them, and scan each."""
    row_count = len(next(iter(columns.values())))
    table = pa.table(
        {
            "key": ["pump"] * row_count,
            "slice": np.arange(row_count) // slice_size,
            **columns,
        }
    )
    group_columns = ["key", "slice"]
    summaries = runs.summarise(
        table.to_batches(batch_size), group_columns, [recurrence]
    )
    seeds = [
        pa.table(seed)
        for seed in runs.chain(summaries, ["key"], group_columns, [recurrence])
    ]
    indexed_table = table.append_column("position", pa.array(range(row_count)))
    seeded_table = pa.concat_tables(
        [*seeds, indexed_table], promote_options="default"
    ).sort_by("slice")
    result = pa.Table.from_batches(
        runs.scan(
            seeded_table.to_batches(batch_size), group_columns, [recurrence], keep=None
        )
    )
    return result.drop_null().to_pydict()


@deterministic
@given(TIMESTAMP_LISTS, st.integers(1, 40), LENGTHS, LENGTHS)
def test_throttle_matches_reference(timestamps, cooldown_ms, slice_size, batch_size):
    initial_state = {"passed_ts": timestamps, "passed_id": list(range(len(timestamps)))}
    result = run_sliced_scan(
        Throttle("time", "id", cooldown_ms), initial_state, slice_size, batch_size
    )
    assert result["passed"] == reference_throttle(timestamps, cooldown_ms)
    assert result["passed_id"] == list(
        np.maximum.accumulate(np.arange(len(timestamps)) * result["passed"])
    )
