"""Null handling, integer parsing and type inference for untyped cells in text files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions.types import INFERRED_TYPES

# Null markers written by spreadsheets and data tools. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Order matters: a column is inferred as the first type whose pattern matches all its values.
_CELL_PATTERNS = {
    "BIGINT": r"\A *[+-]?[0-9]{1,18} *\z",
    "DOUBLE": r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z",
    "BOOLEAN": r"(?i)\A(true|false)\z",
}


def null_if_missing(cell: Column) -> Column:
    """Replace any value in `MISSING_TOKENS` with null."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def parse_count(cell: Column) -> Column:
    """Parse an integer such as `7`, ` +7 ` or `007`; return null for text like `7 un` or `7.5`."""
    return F.when(cell.rlike(_CELL_PATTERNS["BIGINT"]), cell.try_cast("bigint"))


def infer_type(value: Column, declared_type: Column | None = None) -> Column:
    """Return an aggregate expression naming the narrowest type that fits all non-null values.

    `declared_type` holds the type declared by the source file, if any, and overrides inference.
    """
    override_types = [] if declared_type is None else INFERRED_TYPES
    return F.coalesce(
        *(F.when(F.bool_or(declared_type == name), name) for name in override_types),
        *(
            F.when(F.bool_and(value.rlike(pattern)), name)
            for name, pattern in _CELL_PATTERNS.items()
        ),
        F.lit("VARCHAR"),
    )


def cast_to_inferred_type(value: Column, type_name: str) -> Column:
    """Cast `value` to the type named by `infer_type`."""
    return value.cast(INFERRED_TYPES[type_name])
