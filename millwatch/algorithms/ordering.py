"""Skew-resistant ordered computations per key.

A regular window sends all rows of a key to one task. This module splits each hot key into slices that are processed in
parallel. Each slice is reduced to a summary, and a prefix scan over the summaries gives each slice its initial state.
Other keys are not split, and the full rows are shuffled only once.
"""

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from millwatch.algorithms import runs, skew
from millwatch.algorithms.runs import Recurrence
from millwatch.algorithms.skew import SLICE
from millwatch.sources.sizes import estimate_tasks_to_fit_memory

# Memory factor: a sort buffers its rows, and the next operator may buffer a second copy.
SORT_GROWTH = 2


@dataclass(frozen=True)
class Ordering:
    """A per-key sort order, with split points for hot keys and an optional fixed task count."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[skew.SplitPoint]
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_tasks: int | None = None,
    ) -> "Ordering":
        """Build an ordering by detecting hot keys in `rows`. `order` must contain non-null integer SQL expressions.

        Unless `num_tasks` is set, a large input's task count is based on its size, not the session's partition count.
        """
        num_tasks = num_tasks or (
            None
            if rows.isStreaming
            else estimate_tasks_to_fit_memory(rows, SORT_GROWTH)
        )
        return cls(
            keys, order, skew.find_split_points(rows, keys, order, num_tasks), num_tasks
        )

    def preceding(
        self,
        rows: DataFrame,
        maxima: dict[str, str] | None = None,
        sums: dict[str, str] | None = None,
        seed: DataFrame | None = None,
    ) -> DataFrame:
        """Add running maxima and sums of SQL expressions, excluding the current row. They are null if no row precedes it.

        To get the latest value, take the maximum of a struct whose leading fields are the sort order. `seed` contains
        the keys and the new columns, and supplies the aggregates of any rows that precede this input.
        """
        maxima, sums = maxima or {}, sums or {}
        agg_funcs = {**dict.fromkeys(maxima, F.max), **dict.fromkeys(sums, F.sum)}
        agg_inputs = rows.withColumns(
            {name: F.expr(expr) for name, expr in {**maxima, **sums}.items()}
        )
        sliced = self._place(agg_inputs, seed, agg_funcs)
        window = _preceding_rows_window(
            self._sorted_groups, [F.expr(expr) for expr in self.order]
        )
        partitioned = self._gather(sliced) if self.tasks else sliced
        result = partitioned.withColumns(
            {name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()}
        )
        if self.cuts:
            same_slice = " AND ".join(f"{name} <=> _of_{name}" for name in self._groups)
            result = result.join(
                broadcast(self._before_slices(sliced, agg_funcs)),
                F.expr(same_slice),
                "left",
            )
            merge_exprs = {name: f"greatest({name}, _before_{name})" for name in maxima}
            merge_exprs |= {
                name: f"coalesce({name} + _before_{name}, {name}, _before_{name})"
                for name in sums
            }
            result = result.withColumns(
                {name: F.expr(expr) for name, expr in merge_exprs.items()}
            )
        return self._without_seeds(result).select(*agg_inputs.columns)

    def numbered(self, rows: DataFrame, output_col: str, first: int = 0) -> DataFrame:
        """Add a per-key row number starting at `first`."""
        return self.preceding(rows, sums={output_col: "1L"}).withColumn(
            output_col, F.expr(f"coalesce({output_col}, 0L) + {first}")
        )

    def fold(
        self,
        rows: DataFrame,
        recurrences: Sequence[Recurrence],
        seed: DataFrame | None = None,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Evaluate recurrences over each key's rows in order, adding the state and outputs after each row.

        `seed` contains the keys and their initial state. If `keep` is set, the result is filtered to rows where any of
        those boolean outputs is true, plus some extra rows that always include the last row of every key.
        """
        init_exprs = {
            name: expr
            for recurrence in recurrences
            for name, expr in recurrence.start.items()
        }
        output_types = {
            name: dtype
            for recurrence in recurrences
            for name, dtype in recurrence.outputs.items()
        }
        sliced = self._place(rows, seed, init_exprs)
        if self.cuts:
            sliced = sliced.unionByName(
                self._entry_states(sliced, recurrences, init_exprs),
                allowMissingColumns=True,
            )
        sorted_rows = self._arrange(sliced, init_exprs)
        scan = functools.partial(
            runs.scan, groups=self._groups, recurrences=recurrences, keep=keep
        )
        return self._without_seeds(
            sorted_rows.mapInArrow(
                scan, _to_ddl([*sorted_rows.dtypes, *output_types.items()])
            )
        ).drop(SLICE)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    @property
    def _sorted_groups(self) -> list[Column | str]:
        """Return the group sort keys, prefixed with a hash for large sorts.

        Sorting is fastest when the first eight bytes distinguish the keys, but names often share a prefix.
        """
        return [xxhash64(*self._groups), *self._groups] if self.tasks else self._groups

    def _place(
        self, rows: DataFrame, seed: DataFrame | None, state_cols: Iterable[str]
    ) -> DataFrame:
        """Append seed rows and assign slices. Seeds have null sort keys, so they sort first in their key's first slice."""
        if seed is not None:
            rows = rows.unionByName(
                seed.select(*self.keys, *state_cols), allowMissingColumns=True
            )
        return (
            skew.with_slices(rows, self.keys, self.order, self.cuts)
            if self.cuts
            else rows
        )

    def _gather(self, sliced: DataFrame) -> DataFrame:
        return (
            sliced.repartition(self.tasks, *self._groups)
            if self.tasks
            else sliced.repartition(*self._groups)
        )

    def _without_seeds(self, rows: DataFrame) -> DataFrame:
        return rows.filter(f"({self.order[0]}) IS NOT NULL")

    def _before_slices(self, sliced: DataFrame, agg_funcs: dict) -> DataFrame:
        """Aggregate the slices preceding each hot-key slice. Returns one row per slice, bounded by `skew.MAX_SLICES`."""
        hot_rows = sliced.filter(skew.is_hot_key(self.keys, self.cuts))
        slice_totals = hot_rows.groupBy(*self._groups).agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )
        window = _preceding_rows_window(self.keys, [col(SLICE)])
        return slice_totals.select(
            *[F.expr(f"{name} AS _of_{name}") for name in self._groups],
            *[
                agg_func(name).over(window).alias(f"_before_{name}")
                for name, agg_func in agg_funcs.items()
            ],
        )

    def _entry_states(
        self,
        sliced: DataFrame,
        recurrences: Sequence[Recurrence],
        init_exprs: dict[str, str],
    ) -> DataFrame:
        """Return a seed row with the initial state for each slice of a hot key except the first."""
        hot_rows = self._arrange(
            sliced.filter(skew.is_hot_key(self.keys, self.cuts)), init_exprs
        ).select(*self._groups, *init_exprs)
        summarise = functools.partial(
            runs.summarise, groups=self._groups, recurrences=recurrences
        )
        chain = functools.partial(
            runs.chain, keys=self.keys, groups=self._groups, recurrences=recurrences
        )
        summaries = hot_rows.mapInArrow(
            summarise,
            _to_ddl([*hot_rows.dtypes[: len(self._groups)], (runs.SUMMARY, "binary")]),
        )
        return (
            summaries.repartition(*self.keys)
            .sortWithinPartitions(*self._groups)
            .mapInArrow(chain, _to_ddl(hot_rows.dtypes))
        )

    def _arrange(self, sliced: DataFrame, init_exprs: dict[str, str]) -> DataFrame:
        """Repartition and sort by key and slice, then initialize each row's state columns, preserving seed values."""
        existing_cols = set(sliced.columns)
        state_exprs = {
            name: f"coalesce({name}, {expr})" if name in existing_cols else expr
            for name, expr in init_exprs.items()
        }
        return (
            self._gather(sliced)
            .sortWithinPartitions(
                *self._sorted_groups, *[F.expr(expr) for expr in self.order]
            )
            .withColumns({name: F.expr(expr) for name, expr in state_exprs.items()})
        )


def _preceding_rows_window(groups: Sequence[Column | str], order: Sequence[Column]):
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _to_ddl(columns: Iterable[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)
