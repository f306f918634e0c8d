"""Column profiling to help define schemas and choose join keys for unfamiliar tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from terrace.analytics.sketches import DISTINCT_SKETCH_BITS
from terrace.functions.types import column_named, type_name, with_inferred_types


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's inferred lake type, null count, approximate distinct count and range.

    For string columns, the range is the min and max length. Each table is scanned once, and each
    task shuffles only one row of counters and sketches.
    """
    profiles = [
        df.agg(F.array(*map(_profile_column, df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in zip(tables, map(with_inferred_types, tables.values()))
    ]
    return reduce(DataFrame.union, profiles)


def _profile_column(field: StructField) -> Column:
    col = column_named(field.name)
    range_col = F.length(col) if isinstance(field.dataType, StringType) else col
    sketch = F.hll_sketch_agg(
        F.when(col.isNotNull(), F.xxhash64(col)), DISTINCT_SKETCH_BITS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(type_name(field.dataType)).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(col.isNull()).alias("null_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_values"),
        F.min(range_col).cast("string").alias("lowest"),
        F.max(range_col).cast("string").alias("highest"),
    )
