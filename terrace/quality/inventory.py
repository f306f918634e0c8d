"""Storage audits over an object listing (`object_key`, `size_bytes`, `modified_at`).

The listing comes from an object store inventory or `listing.stored_objects`. The catalog has one
row per table, where `folder` is the key prefix of the table's files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.prefixes import PrefixIndex
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

# Large enough to amortize task startup overhead.
TARGET_FILE_BYTES = 128 * 2**20


def sizes_by_layer(objects: DataFrame) -> DataFrame:
    """Return each layer's file, marker and table counts, size, and share of total bytes."""
    key_parts = F.split("object_key", "/", 3)
    is_marker = _is_marker()
    table_stats = objects.groupBy(
        F.when(F.size(key_parts) > 1, key_parts[0]).otherwise("").alias("layer"),
        F.when(F.size(key_parts) > 2, key_parts[1]).alias("table_name"),
    ).agg(
        F.count_if(~is_marker).alias("files"),
        F.count_if(is_marker).alias("markers"),
        F.sum(F.when(is_marker, 0).otherwise(F.col("size_bytes"))).alias("bytes"),
    )
    layer_stats = materialize(
        table_stats.groupBy("layer").agg(
            F.sum("files").alias("file_count"),
            F.sum("markers").alias("marker_count"),
            F.sum("bytes").alias("total_bytes"),
            F.count(F.when(F.col("files") > 0, F.col("table_name"))).alias(
                "table_count"
            ),
        )
    )
    total_bytes = layer_stats.agg(F.sum("total_bytes")).scalar()
    return layer_stats.withColumn(
        "byte_share", F.try_divide("total_bytes", total_bytes)
    )


def find_compaction_candidates(
    objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return tables whose file count compaction would reduce, with the resulting count.

    Files can only be merged within a partition, so each subfolder is evaluated separately.
    """
    key = F.col("object_key")
    partition_stats = (
        objects.where(_in_table_folder() & ~_is_marker())
        .groupBy(_table_folder(), F.regexp_extract(key, r"(?s)\A.*/", 0))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    target_file_count = F.least(
        "files", F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    )
    return (
        partition_stats.groupBy("folder")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.sum(target_file_count).alias("files_needed"),
        )
        .where("files_needed < file_count")
    )


def orphan_folders(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize objects not covered by the catalog per table folder, excluding the landing zone."""
    prefix_index = PrefixIndex.of(catalog, "folder")
    stem_stats = (
        objects.where(_in_table_folder())
        .groupBy(_table_folder(), prefix_index.stem(F.col("object_key")).alias("stem"))
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("modified_at").alias("modified"),
        )
    )
    catalog_prefixes = catalog.select(
        F.col("folder").alias("prefix"), F.lit(True).alias("covers")
    )
    return (
        stem_stats.withColumn(
            "prefix", F.explode_outer(prefix_index.candidates(F.col("stem")))
        )
        .join(catalog_prefixes.distinct(), "prefix", "left")
        .groupBy(stem_stats.columns)
        .agg(F.count("covers").alias("covering"))
        .where("covering = 0")
        .groupBy("folder")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("modified").alias("last_modified"),
        )
    )


def drop_impact(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each catalog entry's files, shared files, and bytes remaining after `DROP TABLE`."""
    prefix_index = PrefixIndex.of(catalog, "folder")
    stem_stats = objects.groupBy(
        prefix_index.stem(F.col("object_key")).alias("stem")
    ).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    entry_counts = catalog.groupBy("folder").agg(F.count("*").alias("entries"))
    # The collected list is bounded: a stem matches at most one folder prefix per character.
    matched_stems = (
        stem_stats.withColumn(
            "folder", F.explode(prefix_index.candidates(F.col("stem")))
        )
        .join(prepare_skew_join(entry_counts, "folder"), "folder")
        .groupBy(stem_stats.columns)
        .agg(
            F.collect_list("folder").alias("folders"),
            (F.sum("entries") > 1).alias("shared"),
        )
    )
    folder_stats = (
        matched_stems.withColumn("folder", F.explode("folders"))
        .groupBy("folder")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            F.sum(F.when(F.col("shared"), F.col("files"))).alias("shared_files"),
        )
    )
    metric_cols = ["file_count", "total_bytes", "shared_files"]
    bytes_left = F.when(F.col("managed"), 0).otherwise(F.col("total_bytes"))
    return (
        catalog.join(folder_stats, "folder", "left")
        .fillna(0, metric_cols)
        .select(
            "table_id",
            "schema_name",
            "table_name",
            *metric_cols,
            bytes_left.alias("bytes_left")
        )
    )


def _is_marker() -> Column:
    return F.substring_index("object_key", "/", -1).rlike(r"\A[._]")


def _in_table_folder() -> Column:
    key = F.col("object_key")
    return (F.size(F.split(key, "/", 3)) == 3) & ~key.startswith("landing/")


def _table_folder() -> Column:
    return F.concat(F.substring_index("object_key", "/", 2), F.lit("/")).alias("folder")
