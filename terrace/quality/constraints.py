"""Primary key, foreign key and NOT NULL constraints. The source enforces them; Parquet doesn't."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from terrace.functions.types import column_named
from terrace.shop import PRIMARY_KEYS, Shop
from terrace.sources.lake import Lake


class ForeignKey(NamedTuple):
    """Each value of `table.column` must exist in the same-named column of one of `parents`."""

    table: str
    column: str
    parents: Sequence[str]


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate values in each table's first column, ignoring nulls."""
    duplicates = [
        df.groupBy(df[0].alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .where("key_value IS NOT NULL AND occurrences > 1")
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, duplicates)


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan values for each foreign key."""
    return reduce(
        DataFrame.union, (_count_orphans_for_key(tables, key) for key in foreign_keys)
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and blank strings per column, scanning each table once."""
    reports = [
        df.agg(F.array(*map(_missing_value_stats, df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, reports)


def validate_bronze_constraints(lake: Lake) -> None:
    """Raise a `ValueError` listing the violations if bronze breaks any source constraint."""
    tables = vars(Shop.from_bronze(lake))
    foreign_keys = [
        ForeignKey(table, key, [parent])
        for table, df in tables.items()
        for parent, key in PRIMARY_KEYS.items()
        if parent != table and key in df.columns
    ]
    qualified_name = F.concat_ws(".", "table_name", "column_name")
    checks = {
        "repeated keys in": find_duplicate_keys(tables).select("table_name").distinct(),
        "orphans in": count_orphans(tables, foreign_keys)
        .where("orphan_rows > 0")
        .select(qualified_name),
        "nulls in": count_missing_values(tables)
        .where("null_count > 0")
        .select(qualified_name),
    }
    violations = [
        f"{rule} {location}"
        for rule, df in checks.items()
        for (location,) in df.collect()
    ]
    if violations:
        raise ValueError("bronze has " + "; ".join(violations))


def _count_orphans_for_key(
    tables: Mapping[str, DataFrame], key: ForeignKey
) -> DataFrame:
    """Count orphans with a union and aggregation, avoiding join skew and fan-out."""
    children = tables[key.table].select(key.column, F.lit(True).alias("is_child"))
    parents = (tables[name].select(key.column, F.lit(False)) for name in key.parents)
    key_stats = (
        reduce(DataFrame.union, parents, children)
        .where(F.col(key.column).isNotNull())
        .groupBy(key.column)
        .agg(
            F.count_if("is_child").alias("rows"), F.bool_and("is_child").alias("orphan")
        )
    )
    return key_stats.select(
        F.lit(key.table).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        F.zeroifnull(F.sum("rows")).alias("rows_checked"),
        F.zeroifnull(F.sum(F.when(F.col("orphan"), F.col("rows")))).alias(
            "orphan_rows"
        ),
        F.count_if("orphan").alias("orphan_keys"),
    )


def _missing_value_stats(field: StructField) -> Column:
    col = column_named(field.name)
    is_blank = (
        F.trim(col) == "" if isinstance(field.dataType, StringType) else F.lit(False)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(col.isNull()).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
    )
