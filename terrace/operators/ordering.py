"""Distributed running totals, lag/lead values and run-length encoding over ordered rows.

A plain window sends a whole group, or a whole table, through a single task. Here the rows are
range-partitioned into slices of similar size, windows run within each slice, and one summary row
per slice propagates the results across slice boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.scratch import materialize
from terrace.session import create_local_df

# Groups up to this size are processed by a single task.
MAX_UNSLICED_GROUP_SIZE = 50_000

_SLICE = "_slice"
_UNSLICED = -1


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and expression in `totals`.

    `order_by` must order the rows uniquely. Summing a literal 1 yields row numbers.
    """
    sliced = _slice_by_range(df, order_by)
    slice_sums = sliced.groupBy(_SLICE).agg(
        *(F.sum(amount).alias(f"_before_{name}") for name, amount in totals.items())
    )
    offsets, prefix_sums = [], [0] * len(totals)
    for slice_id, *amounts in sorted(slice_sums.collect()):
        offsets.append((slice_id, *prefix_sums))
        prefix_sums = [
            total + (amount or 0) for total, amount in zip(prefix_sums, amounts)
        ]
    offsets_df = create_local_df(df.sparkSession, offsets, slice_sums.schema)
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(F.broadcast(offsets_df), _SLICE).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(amount).over(window)).alias(name)
            for name, amount in totals.items()
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with oversized groups split into slices.

    Group columns must not be null, and `order_by` must order each group's rows uniquely.
    """

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _any_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        max_unsliced_size: int = MAX_UNSLICED_GROUP_SIZE,
    ) -> Self:
        sizes = df.groupBy(*group_by).agg(F.count("*").alias("_size"))
        oversized = sizes.where(F.col("_size") > max_unsliced_size).select(*group_by)
        if oversized.isEmpty():
            return cls(
                df.withColumn(_SLICE, F.lit(_UNSLICED)), group_by, order_by, False
            )
        oversized = materialize(oversized)
        unsliced = df.join(oversized, list(group_by), "left_anti").withColumn(
            _SLICE, F.lit(_UNSLICED)
        )
        sliced = _slice_by_range(
            df.join(oversized, list(group_by), "left_semi"), [*group_by, *order_by]
        )
        return cls(unsliced.unionByName(sliced), group_by, order_by, True)

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        filtered = self._rows.where(condition)
        return replace(
            self, _rows=materialize(filtered) if self._any_sliced else filtered
        )

    def annotate(
        self,
        position: str | None = None,
        size: str | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> Self:
        """Add a 1-based row number (`position`), the group size (`size`) and lag/lead columns.

        `previous` (lag) and `following` (lead) map new column names to non-null source columns.
        """
        previous, following = previous or {}, following or {}
        slice_window = Window.partitionBy(*self._group, _SLICE)
        ordered_window = slice_window.orderBy(*self._order)
        counts = {
            position: F.row_number().over(ordered_window),
            size: F.count("*").over(slice_window),
        }
        counts = {name: count.cast("bigint") for name, count in counts.items() if name}
        lag_lead_cols = {
            **{
                name: F.lag(column).over(ordered_window)
                for name, column in previous.items()
            },
            **{
                name: F.lead(column).over(ordered_window)
                for name, column in following.items()
            },
        }
        df = self._rows.withColumns({**counts, **lag_lead_cols})
        if self._any_sliced:
            carryover = self._carried_across_slices(position, size, previous, following)
            adjusted_cols = {
                **{
                    name: F.col(name) + F.zeroifnull(f"_carried.{name}")
                    for name in counts
                },
                **{
                    name: F.coalesce(name, f"_carried.{name}") for name in lag_lead_cols
                },
            }
            df = df.join(carryover, [*self._group, _SLICE], "left")
            df = df.withColumns(adjusted_cols).drop("_carried")
        return replace(self, _rows=df)

    def _carried_across_slices(
        self,
        position: str | None,
        size: str | None,
        previous: Mapping[str, str],
        following: Mapping[str, str],
    ) -> DataFrame:
        """Return, per slice, the row counts and boundary values from its group's other slices."""
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.where(F.col(_SLICE) != _UNSLICED)
            .groupBy(*self._group, _SLICE)
            .agg(
                F.count("*").alias("_rows"),
                *(
                    F.max_by(column, sort_key).alias(name)
                    for name, column in previous.items()
                ),
                *(
                    F.min_by(column, sort_key).alias(name)
                    for name, column in following.items()
                ),
            )
        )
        group_window = Window.partitionBy(*self._group)
        ordered_window = group_window.orderBy(_SLICE)
        carryover = {
            position: F.sum("_rows").over(ordered_window) - F.col("_rows"),
            size: F.sum("_rows").over(group_window) - F.col("_rows"),
            **{name: F.lag(name).over(ordered_window) for name in previous},
            **{name: F.lead(name).over(ordered_window) for name in following},
        }
        fields = [value.alias(name) for name, value in carryover.items() if name]
        return materialize(
            summaries.select(*self._group, _SLICE, F.struct(*fields).alias("_carried"))
        )


def collapse_runs(groups: OrderedGroups, value: str, moment: str) -> DataFrame:
    """Collapse each run of consecutive rows with the same `value` into its first row.

    Adds `run` (1-based within each group), `run_length` and `ended_at`, the `moment` of the next
    run's first row or null for a group's last run.
    """
    run_starts = (
        groups.annotate(position="_position", size="_size", previous={"_before": value})
        .where(~F.col("_before").eqNullSafe(F.col(value)))
        .annotate(position="run", following={"_next": "_position", "ended_at": moment})
        .rows()
    )
    length = F.coalesce("_next", F.col("_size") + 1) - F.col("_position")
    return run_starts.withColumn("run_length", length).drop(
        "_position", "_size", "_before", "_next"
    )


def _slice_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure every reader sees the same slices.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )
