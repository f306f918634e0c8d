"""Ingest any number of stock files from the landing area into a single bronze table."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.cells import parse_count
from terrace.plans.stock import STOCK_COLUMNS
from terrace.scratch import materialize
from terrace.session import run_concurrently
from terrace.sources.decoding import FORMATS, decode_files
from terrace.sources.file_columns import cell_named, cell_value, column_types
from terrace.sources.lake import Lake

logger = logging.getLogger(__name__)


class IngestionResult(NamedTuple):
    records: DataFrame
    files: DataFrame


def ingest_stock_files(
    lake: Lake,
    files: DataFrame,
    table: str = "stock_records",
    formats: Collection[str] = FORMATS,
) -> IngestionResult:
    """Overwrite `bronze.<table>` with the records of all valid stock files in the given formats.

    `files` has `file_name` and `content` columns, or comes from `Landing.files`. Rejected files
    never fail the job: they go to `quarantine.<table>` with the reason and their content or path.
    """
    records, file_results = validate_stock_files(
        decode_files(files, formats, wanted=STOCK_COLUMNS)
    )
    rejected = file_results.where("NOT accepted").select("file_name", "reason")
    # Semi join first to avoid shuffling the content of accepted files.
    quarantined = rejected.join(
        files.join(rejected, "file_name", "left_semi"), "file_name", "left"
    )
    records, _, rejected_count = run_concurrently(
        lake.spark,
        lambda: lake.store(records, "bronze", table),
        lambda: lake.store(quarantined, "quarantine", table),
        rejected.count,
    )
    logger.info("%d files were rejected; see quarantine.%s", rejected_count, table)
    return IngestionResult(records, file_results)


def validate_stock_files(decoded: DataFrame) -> IngestionResult:
    """Return the typed records of valid files and the validation result for every file.

    A file is valid if it decodes without errors and has both stock columns.
    """
    rows = materialize(_extract_stock_rows(decoded))
    results = materialize(_summarize_file_validation(rows))
    records = rows.where("is_record").join(
        results.where("NOT accepted"), "file_name", "left_anti"
    )
    return IngestionResult(records.select("file_name", *STOCK_COLUMNS), results)


def infer_stock_csv_types(files: DataFrame) -> DataFrame:
    """Return each column's position, value count and inferred type for valid stock CSV files."""
    has_columns = [F.array_contains("columns", name) for name in STOCK_COLUMNS]
    types = column_types(decode_files(files, ["csv"]).where(F.least(*has_columns)))
    return types.select(
        "file_name", "position", "column_name", "value_count", "inferred_type"
    )


def _extract_stock_rows(decoded: DataFrame) -> DataFrame:
    product, count = (
        cell_named(name, F.col("columns"), F.col("cells")) for name in STOCK_COLUMNS
    )
    return decoded.select(
        "file_name",
        "format",
        "problem",
        F.isnotnull("cells").alias("is_record"),
        *(
            F.array_contains("columns", name).alias(f"has_{name}")
            for name in STOCK_COLUMNS
        ),
        cell_value(product).alias("produto"),
        parse_count(count).alias("estoque_atual"),
    )


def _summarize_file_validation(rows: DataFrame) -> DataFrame:
    """Return one row per file with its format, accepted flag, row count and rejection reason."""
    flags = ["is_record", *(f"has_{name}" for name in STOCK_COLUMNS)]
    # Grouping by `problem` leaves only counters in the record-level aggregation, avoiding a sort.
    counts = rows.groupBy("file_name", "format", "problem")
    counts = counts.agg(*(F.count_if(flag).alias(flag) for flag in flags))
    errors = [
        F.when(F.sum(f"has_{name}") == 0, f"no column {name}") for name in STOCK_COLUMNS
    ]
    reason = F.coalesce(F.min("problem"), *errors)
    return counts.groupBy("file_name", "format").agg(
        reason.isNull().alias("accepted"),
        F.when(reason.isNull(), F.sum("is_record")).otherwise(0).alias("row_count"),
        reason.alias("reason"),
    )
