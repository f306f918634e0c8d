"""Tables range-partitioned by key, so that an update touches only a few small partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.sources.lake import Lake

KEY_RANGE = "key_range"
# Session config key for the target size of a range.
RANGE_BYTES_SETTING = "terrace.state.rangeBytes"
RANGE_BYTES = 64 * 2**20

_MIN_KEY = -(2**63)


def floor_index(sorted_bounds: list[int], value: Column) -> Column:
    """Binary search for the index of the last bound <= `value`, returning 0 if there is none."""
    bounds_array = long_array(sorted_bounds)
    steps = F.lit(
        [2**power for power in reversed(range(len(sorted_bounds).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step) <= value, acc + step
        ).otherwise(acc),
    )


def long_array(numbers: list[int]) -> Column:
    """Build a bigint array literal in a single Spark call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table range-partitioned on a 64-bit `key`, with each range's lower bound in `key_range`.

    The table starts as one range, and a range is split when it reaches twice the target size, so
    the cost of reading or replacing a set of keys doesn't grow with the table. Ranges are sized in
    stored bytes, so dense packing is disabled: it would leave more rows to rewrite per range.
    """

    lake: Lake
    layer: str
    table: str
    key: Column

    def ranges_of(
        self, df: DataFrame, low: Column | None = None, high: Column | None = None
    ) -> list[int]:
        """Return the ranges containing the keys in `df`, or overlapping a row's [`low`, `high`]."""
        bounds = self._bounds()
        if len(bounds) == 1:
            return bounds
        endpoints = (
            floor_index(bounds, self.key if end is None else end) for end in (low, high)
        )
        spans = df.select(*endpoints).toDF("first", "last").distinct()
        range_indices = (
            spans.select(F.explode(F.sequence("first", "last"))).distinct().collect()
        )
        return sorted(bounds[index] for (index,) in range_indices)

    def read(self, ranges: list[int], like: DataFrame) -> DataFrame:
        """Read `ranges` with the columns of `like`, or no rows if the table doesn't exist yet."""
        stored = self.lake.find(self.layer, self.table)
        if stored is None:
            return like.limit(0)
        return stored.where(F.col(KEY_RANGE).isin(ranges)).select(like.columns)

    def replace(self, ranges: list[int], df: DataFrame) -> None:
        """Atomically overwrite `ranges` with `df`, whose keys must fall within those ranges."""
        self._write(ranges, df, self._bounds())
        self._split(ranges)

    def load(self, df: DataFrame, version: str) -> None:
        """Overwrite the whole table, unless it already contains `version`."""
        if not self.lake.holds(self.layer, self.table, version):
            single_range = df.withColumn(KEY_RANGE, F.lit(_MIN_KEY))
            self.lake.store(
                single_range, self.layer, self.table, KEY_RANGE, [version], dense=False
            )
        self._split(self._bounds())

    def clear(self) -> None:
        self.lake.drop_table(self.layer, self.table)

    def _bounds(self) -> list[int]:
        self.lake.find(self.layer, self.table)
        partition_names = self.lake.storage.partitions(
            self.lake.location(self.layer, self.table)
        )
        return sorted(
            {_MIN_KEY, *(int(name.partition("=")[2]) for name in partition_names)}
        )

    def _write(self, ranges: list[int], df: DataFrame, bounds: list[int]) -> None:
        with_range = df.withColumn(
            KEY_RANGE, long_array(bounds)[floor_index(bounds, self.key)]
        )
        rebalanced = with_range.hint("rebalance", KEY_RANGE)
        self.lake.replace_partitions(
            rebalanced, self.layer, self.table, KEY_RANGE, ranges, dense=False
        )

    def _split(self, ranges: list[int]) -> None:
        storage = self.lake.storage
        location = self.lake.location(self.layer, self.table)
        range_bytes = int(
            self.lake.spark.conf.get(RANGE_BYTES_SETTING, str(RANGE_BYTES))
        )
        partition_paths = {bound: f"{location}/{KEY_RANGE}={bound}" for bound in ranges}
        split_counts = {
            bound: storage.total_size(path) // range_bytes
            for bound, path in partition_paths.items()
            if storage.exists(path)
        }
        oversized = [bound for bound, count in split_counts.items() if count >= 2]
        if not oversized:
            return
        df = self.lake.table(self.layer, self.table).where(
            F.col(KEY_RANGE).isin(oversized)
        )
        num_splits = sum(split_counts[bound] for bound in oversized)
        quantiles = F.expr(
            f"array({', '.join(f'{i / num_splits}D' for i in range(1, num_splits))})"
        )
        (split_points,) = df.select(
            F.percentile_approx(self.key, quantiles, 20 * num_splits)
        ).first()
        bounds = self._bounds()
        if set(split_points).difference(bounds):
            self._write(oversized, df.drop(KEY_RANGE), sorted({*bounds, *split_points}))
