"""Per-key throttling with a fixed cooldown, implemented as a recurrence for `Ordering.fold`."""

from dataclasses import dataclass

import numpy as np

from millwatch.algorithms.runs import Arrays, get_run_start_indices


@dataclass(frozen=True)
class Throttle:
    """Sets `passed` on a key's first row and on each row at least `quiet_ms` after the last one that passed.

    Suppressed rows do not extend the cooldown. `passed_ts` and `passed_id` identify the latest row that
    passed, which may be the current row.
    """

    time: str
    row_id: str
    quiet_ms: int

    def __post_init__(self):
        if self.quiet_ms <= 0:
            raise ValueError("the quiet time must be positive")

    @property
    def start(self) -> dict[str, str]:
        return {"passed_ts": self.time, "passed_id": self.row_id}

    @property
    def outputs(self) -> dict[str, str]:
        return {"passed": "boolean"}

    def scan(self, batch: Arrays, is_run_start: np.ndarray) -> Arrays:
        timestamps = np.maximum(
            batch["passed_ts"], batch["passed_ts"][get_run_start_indices(is_run_start)]
        )
        # Capping gaps at the cooldown puts all runs on one monotonic timeline, so pointer jumping covers them together.
        gaps = np.minimum(np.diff(timestamps, prepend=timestamps[0]), self.quiet_ms)
        timeline = np.cumsum(np.where(is_run_start, self.quiet_ms, gaps))
        end = len(timeline)
        next_index = np.append(np.searchsorted(timeline, timeline + self.quiet_ms), end)
        visited = np.arange(end + 1) == 0
        while not visited[end]:
            visited[next_index[visited]] = True
            next_index = next_index[next_index]
        passed = visited[:end]
        last_passed_index = get_run_start_indices(passed)
        return {
            "passed_ts": timestamps[last_passed_index],
            "passed_id": batch["passed_id"][last_passed_index],
            "passed": passed,
        }

    def summarise(self, prev_summary: tuple | None, batch: Arrays) -> tuple:
        """Map each candidate timestamp of the slice's first passed row to the timestamp and id of its last passed row.

        A carried-over cooldown ends at most `quiet_ms` into the slice, which bounds the number of candidates.
        """
        first_ts, last_ts, last_id = prev_summary or [np.empty(0, dtype=np.int64)] * 3
        timestamps, unique_index = np.unique(
            np.maximum.accumulate(batch["passed_ts"]), return_index=True
        )
        ids = batch["passed_id"][unique_index]

        next_index = np.searchsorted(timestamps, timestamps + self.quiet_ms)
        final_index = np.where(
            next_index < len(timestamps), next_index, np.arange(len(timestamps))
        )
        for _ in range(len(timestamps).bit_length()):
            final_index = final_index[final_index]

        unseen = timestamps > first_ts[-1] if len(first_ts) else slice(None)
        first_ts = np.append(first_ts, timestamps[unseen])
        candidate_count = np.searchsorted(first_ts, first_ts[0] + self.quiet_ms) + 1
        last_ts = np.append(last_ts, timestamps[unseen])[:candidate_count]
        last_id = np.append(last_id, ids[unseen])[:candidate_count]

        next_pass = np.searchsorted(timestamps, last_ts + self.quiet_ms)
        has_next_pass = next_pass < len(timestamps)
        last_passed_index = final_index[next_pass[has_next_pass]]
        last_ts[has_next_pass], last_id[has_next_pass] = (
            timestamps[last_passed_index],
            ids[last_passed_index],
        )
        return first_ts[:candidate_count], last_ts, last_id

    def resume(self, state: dict | None, summary: tuple) -> dict:
        first_ts, last_ts, last_id = summary
        index = (
            0
            if state is None
            else np.searchsorted(first_ts, state["passed_ts"] + self.quiet_ms)
        )
        if index == len(first_ts):
            return {name: state[name] for name in self.start}
        return {"passed_ts": last_ts[index], "passed_id": last_id[index]}
