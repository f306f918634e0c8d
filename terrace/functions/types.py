"""Lake column types, either inferred from a DataFrame schema or declared in DDL."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

# The six types that schema inference can produce.
INFERRED_TYPES = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampNTZType(),
    "DATE": DateType(),
    "VARCHAR": StringType(),
}

# Common SQL types that Spark names or interprets differently.
_SPARK_TYPE_ALIASES = {
    r"VARCHAR|TEXT": "STRING",
    r"TIMESTAMP(\s*\(\d\))?": "TIMESTAMP_NTZ",
    r"DOUBLE\s+PRECISION": "DOUBLE",
    r"VARBINARY": "BINARY",
}
_SQL_NAMES = {
    "int": "integer",
    "string": "varchar",
    "timestamp_ntz": "timestamp",
    "float": "real",
}
_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]
_FLOATS = (FloatType, DoubleType)
_TIMESTAMPS = (TimestampType, TimestampNTZType)
_NESTED = (StructType, ArrayType, MapType, VariantType)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted_name(name))


def type_name(data_type: DataType) -> str:
    """Return the standard SQL name of a type, as written in DDL."""
    return _SQL_NAMES.get(data_type.simpleString(), data_type.simpleString())


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Cast every column to one of the six inferred types, based on the schema alone."""
    return rows.select(
        [_cast_inferred_column(field).alias(field.name) for field in rows.schema]
    )


def parse_ddl_schema(ddl: str) -> StructType:
    """Parse a `CREATE TABLE` column list, such as "id BIGINT, name VARCHAR"."""
    for pattern, spark_type in _SPARK_TYPE_ALIASES.items():
        ddl = re.sub(rf"(?i)(?<=\s)({pattern})(?=\s*(,|$|NOT\s+NULL))", spark_type, ddl)
    return StructType.fromDDL(ddl)


def enforce_schema(rows: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    A missing column raises immediately. A value that doesn't fit its type fails the job at run
    time, reporting the column and value; it is never nulled or truncated. The one intentional
    lossy cast: a timestamp column named `*_date` and declared DATE drops its time of day.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    schema = parse_ddl_schema(ddl)
    missing = [
        field.name for field in schema if field.name.lower() not in source_fields
    ]
    if missing:
        raise SchemaMismatch(f"declared columns {missing} are not among {rows.columns}")
    try:
        return rows.select(
            [
                _cast_declared_column(source_fields[field.name.lower()], field)
                for field in schema
            ]
        )
    except AnalysisException as error:
        raise SchemaMismatch(f"{rows.dtypes} cannot become ({ddl})") from error


def align_to_table_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a table schema by name, appending any extra input columns.

    Missing columns are filled with null. Raises if an inferred type differs from the table's.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    null_df = rows.select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
    inferred_fields = dict(zip(source_fields, with_inferred_types(rows).schema))
    columns = []
    for field, expected in zip(schema, with_inferred_types(null_df).schema):
        source = source_fields.pop(field.name.lower(), None)
        if (
            source
            and (dtype := inferred_fields[field.name.lower()].dataType)
            != expected.dataType
        ):
            raise SchemaMismatch(
                f"column {field.name} holds {type_name(field.dataType)}, not {type_name(dtype)}"
            )
        null_column = F.lit(None).cast(field.dataType).alias(field.name)
        if source and field.dataType == expected.dataType:
            columns.append(_cast_inferred_column(source).alias(field.name))
        else:
            columns.append(
                _cast_declared_column(source, field) if source else null_column
            )
    return rows.select(
        *columns,
        *(
            _cast_inferred_column(extra).alias(extra.name)
            for extra in source_fields.values()
        ),
    )


def _cast_inferred_column(field: StructField) -> Column:
    value = column_named(field.name)
    source = field.dataType
    if isinstance(source, IntegralType):
        return value.cast("bigint")
    if isinstance(source, _FLOATS):
        return F.when(~F.isnan(value), value.cast("double"))
    if isinstance(source, DecimalType):
        return value.cast("double")
    if isinstance(source, TimestampType):
        return to_utc_timestamp_ntz(value)
    if source in INFERRED_TYPES.values():
        return value
    return _cast_to_string(value, source)


def _cast_to_string(value: Column, source: DataType) -> Column:
    if isinstance(source, _NESTED):
        return F.to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    if isinstance(source, BinaryType):
        return F.hex(value)
    return value.cast("string")


def _cast_declared_column(actual: StructField, declared: StructField) -> Column:
    value = column_named(actual.name)
    source = actual.dataType
    target = declared.dataType
    if isinstance(source, TimestampType) and source != target:
        value = to_utc_timestamp_ntz(value)
        source = TimestampNTZType()
    converted, is_valid = _convert(value, source, target, declared.name)
    if is_valid is not None:
        message = F.concat(
            F.lit(f"column {declared.name} is declared {type_name(target)} but holds "),
            _cast_to_string(value, source),
        )
        converted = F.when(value.isNull() | is_valid, converted).otherwise(
            F.raise_error(message)
        )
    if not declared.nullable:
        message = f"column {declared.name} is declared not null but holds null"
        converted = F.coalesce(converted, F.raise_error(message))
    return converted.alias(declared.name, metadata={})


def _convert(
    value: Column, source: DataType, target: DataType, name: str
) -> tuple[Column, Column | None]:
    """Return the cast value and its validity check, which is None if the cast is always safe."""
    if source == target:
        return value, None
    if isinstance(target, (VarcharType, CharType)):
        return (
            _cast_to_string(value, source),
            F.length(_cast_to_string(value, source)) <= target.length,
        )
    if isinstance(target, StringType):
        return _cast_to_string(value, source), None
    if _is_widening_cast(source, target):
        return value.cast(target), None
    converted = value.try_cast(target)
    drops_digits = isinstance(source, NumericType) and not isinstance(target, _FLOATS)
    drops_time = isinstance(source, _TIMESTAMPS) and not name.lower().endswith("_date")
    if drops_digits or drops_time:
        return converted, converted.try_cast(source) == value
    if isinstance(source, StringType) and isinstance(target, DecimalType):
        return converted, converted.cast("double") == value.try_cast("double")
    return converted, converted.isNotNull()


def _is_widening_cast(source: DataType, target: DataType) -> bool:
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) < _INTEGERS_BY_WIDTH.index(target)
    return isinstance(source, NumericType) and isinstance(target, DoubleType)
