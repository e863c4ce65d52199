"""Executor-side code for `Ordering.fold`: evaluates recurrences over sorted Arrow batches, one in memory at a time.

A run is a sequence of consecutive rows with the same group key. All runs in a batch are computed together in NumPy.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUMMARY = "_summary"

Arrays = dict[str, np.ndarray]
Batches = Iterable[pa.RecordBatch]


class Recurrence(Protocol):
    """A stateful computation over ordered rows.

    `start` maps each state column to a SQL expression for a row's state if it were the first in its run. These columns
    are the recurrence's only input, so a saved state can replace the rows that produced it.
    `outputs` maps additional result columns to their types.
    """

    start: dict[str, str]
    outputs: dict[str, str]

    def scan(self, rows: Arrays, is_run_start: np.ndarray) -> Arrays:
        """Return the state and outputs after each row. `is_run_start` marks the first row of each run."""

    def summarise(self, prev_summary: tuple | None, rows: Arrays) -> tuple:
        """Update a slice's summary with more rows. The summary describes how the slice transforms any initial state."""

    def resume(self, state: dict | None, summary: tuple) -> dict:
        """Apply a slice's summary to `state` and return the final state. `state` is None for a key's first slice."""


def get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def scan(
    batches: Batches,
    groups: Sequence[str],
    recurrences: Sequence[Recurrence],
    keep: Sequence[str] | None,
) -> Iterator[pa.RecordBatch]:
    """Add state and output columns. If a run continues from the previous batch, its last state is prepended as a seed."""
    last_state = {}
    for batch, is_run_start in _with_run_starts(batches, groups):
        rows = _get_state_arrays(batch, recurrences)
        is_run_end = np.append(is_run_start[1:], True)
        if not is_run_start[0]:
            rows = {
                name: np.insert(values, 0, last_state[name])
                for name, values in rows.items()
            }
            is_run_start = np.insert(is_run_start, 0, True)
        results = {
            name: values[-batch.num_rows :]
            for recurrence in recurrences
            for name, values in recurrence.scan(rows, is_run_start).items()
        }
        last_state = {name: results[name][-1] for name in rows}
        output = pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | results)
        yield (
            output
            if keep is None
            else output.filter(
                np.any([is_run_end, *(results[name] for name in keep)], axis=0)
            )
        )


def summarise(
    batches: Batches, groups: Sequence[str], recurrences: Sequence[Recurrence]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run with its group columns and the summaries of all recurrences."""
    group, summaries = None, []
    for batch, is_run_start in _with_run_starts(batches, groups):
        bounds = np.union1d(np.flatnonzero(is_run_start), [0, batch.num_rows])
        for start, end in zip(bounds, bounds[1:]):
            if is_run_start[start]:
                if group is not None:
                    yield _with_summary(group, summaries)
                group, summaries = batch.select(groups).slice(start, 1), [None] * len(
                    recurrences
                )
            rows = _get_state_arrays(batch.slice(start, end - start), recurrences)
            summaries = [
                recurrence.summarise(summary, rows)
                for recurrence, summary in zip(recurrences, summaries)
            ]
    if group is not None:
        yield _with_summary(group, summaries)


def chain(
    batches: Batches,
    keys: Sequence[str],
    groups: Sequence[str],
    recurrences: Sequence[Recurrence],
) -> Iterator[pa.RecordBatch]:
    """Apply each key's slice summaries in order, yielding the initial state of every slice except the first."""
    state = None
    for batch, is_run_start in _with_run_starts(batches, keys):
        for index, pickled_summaries in enumerate(batch[SUMMARY]):
            if is_run_start[index]:
                state = None
            else:
                group = {name: batch[name].slice(index, 1) for name in groups}
                yield pa.record_batch(
                    group | {name: np.array([value]) for name, value in state.items()}
                )
            state = {
                name: value
                for recurrence, summary in zip(
                    recurrences, pickle.loads(pickled_summaries.as_py())
                )
                for name, value in recurrence.resume(state, summary).items()
            }


def _with_run_starts(
    batches: Batches, groups: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    last_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[name] for name in groups]
        is_run_start = np.zeros(batch.num_rows, dtype=bool)
        is_run_start[0] = [column[0].as_py() for column in columns] != last_group
        for column in columns:
            current, previous = column[1:], column[:-1]
            has_changed = pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            )
            is_run_start[1:] |= has_changed.to_numpy(zero_copy_only=False)
        last_group = [column[-1].as_py() for column in columns]
        yield batch, is_run_start


def _get_state_arrays(
    batch: pa.RecordBatch, recurrences: Sequence[Recurrence]
) -> Arrays:
    return {
        name: batch[name].to_numpy()
        for recurrence in recurrences
        for name in recurrence.start
    }


def _with_summary(group: pa.RecordBatch, summaries: list[tuple]) -> pa.RecordBatch:
    return group.append_column(
        SUMMARY, pa.array([pickle.dumps([tuple(summary) for summary in summaries])])
    )
