"""Data lake of Parquet tables, stored at `<root>/<layer>/<table>` and registered in the catalog."""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from typing import Self
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from terrace.functions.types import (
    quoted_name,
    type_name,
    align_to_table_schema,
    enforce_schema,
    with_inferred_types,
)
from terrace.scratch import scratch_path
from terrace.session import with_task_limits, create_local_df, map_concurrently
from terrace.sources.storage import ADDED, VERSION_PREFIX, Storage

logger = logging.getLogger(__name__)

MAIN_LAYERS = ("bronze", "silver", "gold")
# Top-level folders that hold raw files instead of tables.
FILE_AREAS = ("landing", "exports")
# Object stores, where renaming a folder copies its files.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "wasb", "wasbs", "oss")
# Names repeat across many rows. With the default 1 MB dictionary page, Parquet falls back to plain
# encoding too early.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "7",
    "parquet.dictionary.page.size": str(8 * 2**20),
}
# The same options as a CREATE TABLE clause.
USING_PARQUET = "USING parquet OPTIONS ({})".format(
    ", ".join(f"'{name}' = '{value}'" for name, value in PARQUET_OPTIONS.items())
)
# Stores the schema when it can't be inferred from the data files (partitioning or added columns).
_LAYOUT_FILE = "_layout.json"
_FINISHED_MARKER = "_finished"
_DELIVERY_PREFIX = "_delivery-"
_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]*")


class Lake:
    """Publishes, reads and drops the tables under a root path, which may be any Hadoop URI.

    Each layer is a schema in the session's catalog. Several lakes can share a catalog if each has
    a `prefix` for its schema names; without one, table names look like `gold.sales_by_day`.
    Concurrent writes to the same table are not supported.

    Where renames are cheap, data files are stored directly in the table folder and a new version is
    renamed into place. A `versioned` lake, the default on object stores, instead writes each
    version once, to its own subfolder, and then updates the table location in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        versioned: bool | None = None,
    ):
        self.spark = with_task_limits(spark)
        self.storage = Storage(spark.sparkContext, root)
        self.root = self.storage.root
        self.prefix = _validate_name(prefix) if prefix else ""
        is_object_store = urlsplit(self.root).scheme in OBJECT_STORE_SCHEMES
        self.versioned = is_object_store if versioned is None else versioned
        self._withdrawn: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary lake for the lifetime of the application."""
        return cls(
            spark, scratch_path(spark, "lake"), prefix=f"lake{uuid.uuid4().hex[:12]}_"
        )

    # Names and paths

    def schema_name(self, layer: str) -> str:
        return self.prefix + _validate_name(layer)

    def table_name(self, layer: str, table: str) -> str:
        return f"`{self.schema_name(layer)}`.`{_validate_name(table)}`"

    def folder(self, layer: str, table: str | None = None) -> str:
        layer_folder = f"{self.root}/{_validate_name(layer)}"
        return (
            layer_folder if table is None else f"{layer_folder}/{_validate_name(table)}"
        )

    def location(self, layer: str, table: str) -> str:
        """Return the path of the latest committed version, falling back to the table folder."""
        folder = self.folder(layer, table)
        versions = (
            f"{folder}/{name}"
            for name in self.storage.names(folder, f"{VERSION_PREFIX}*")[::-1]
        )
        return next(
            (
                path
                for path in versions
                if self.storage.exists(f"{path}/{_FINISHED_MARKER}")
            ),
            folder,
        )

    # Reading

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a table through the catalog. Fails if the table is not registered."""
        return self.spark.table(self.table_name(layer, table))

    def read_files(self, layer: str, table: str) -> DataFrame:
        """Read a table's files directly, bypassing the catalog."""
        location = self.location(layer, table)
        layout = self._layout(location)
        reader = (
            self.spark.read.schema(layout["columns"]) if layout else self.spark.read
        )
        return reader.parquet(location)

    def find(self, layer: str, table: str) -> DataFrame | None:
        """Return a table's current data, whichever run wrote it, or None if it doesn't exist.

        Refreshes or re-registers the table as needed.
        """
        if self.is_registered(layer, table):
            location = self.location(layer, table)
            is_stale = location != self.folder(layer, table) and not self._points_at(
                layer, table
            )
            if not (self.storage.recover(location) or is_stale):
                self.spark.catalog.refreshTable(self.table_name(layer, table))
                return self.table(layer, table)
            self._unregister(layer, table)
        return self.table(layer, table) if self.register(layer, table) else None

    def require(self, layer: str, table: str) -> DataFrame:
        """Like `find`, but raise `LookupError` if the table doesn't exist."""
        df = self.find(layer, table)
        if df is None:
            raise LookupError(f"{layer}.{table} has not been published in {self.root}")
        return df

    def expand(self, statement: str) -> str:
        """Expand layer placeholders like `${gold}` to schema names, and `${root}` to the root."""

        def resolve(placeholder: re.Match) -> str:
            return (
                self.root
                if placeholder[1] == "root"
                else self.schema_name(placeholder[1])
            )

        return re.sub(r"\$\{(\w+)}", resolve, statement)

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run Spark SQL against the lake's tables. Keyword arguments bind `:name` parameters.

        Storage is the source of truth: a table or layer missing from the session's catalog is
        registered when a statement references it, and `DROP TABLE` also removes the table folder.
        """
        statement = self.expand(statement)
        command, table_ref = (None, None) if parameters else self._command(statement)
        if table_ref and command == "DropTable":
            if self.is_registered(*table_ref) or self.storage.exists(
                self.folder(*table_ref)
            ):
                self.drop_table(*table_ref)
                return self.spark.range(0).select()
        with (
            self.storage.making(self.folder(*table_ref)) if table_ref else nullcontext()
        ):
            while True:
                try:
                    return self.spark.sql(statement, args=parameters or None)
                except AnalysisException as error:
                    if not self._register_missing(error):
                        raise

    def run_sql(self, *statements: str) -> None:
        """Execute statements eagerly and in order, stopping at the first failure."""
        for statement in statements:
            result = self.sql(statement)
            if result.columns:
                result.write.format("noop").mode("overwrite").save()

    # Writing

    def create_layer(self, layer: str) -> None:
        schema = self.schema_name(layer)
        folder = self.folder(layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_quote_sql_string(folder)}"
        )
        self._check_owns_schema(layer)

    def publish(
        self, df: DataFrame, layer: str, table: str, columns: str | None = None
    ) -> DataFrame:
        """Apply `columns` (such as "id BIGINT, name VARCHAR") or inferred types, then `store`."""
        typed_df = enforce_schema(df, columns) if columns else with_inferred_types(df)
        return self.store(typed_df, layer, table)

    def store(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: str | Sequence[str] | None = None,
        deliveries: Collection[str] = (),
        dense: bool = True,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the new table from the catalog.

        The new version is fully staged before it replaces the old one, so a failed write leaves
        the old version readable and `df` may read from the table being overwritten.
        `deliveries` records the IDs of the source batches, for `holds`. If `dense` is false, the
        session's Parquet settings are used instead of `PARQUET_OPTIONS`.
        """
        self.create_layer(layer)
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "partition_by": partition_by,
        }
        with self._next_version(layer, table) as staging_dir:
            _write(df, staging_dir, partition_by, dense)
            if partition_by:
                self.storage.mark_partitions(staging_dir)
                self.storage.write_text(
                    f"{staging_dir}/{_LAYOUT_FILE}", json.dumps(layout)
                )
            for delivery in deliveries:
                self.storage.touch(
                    f"{staging_dir}/{_DELIVERY_PREFIX}{_validate_name(delivery)}"
                )
            self.adopt(staging_dir, layer, table, **layout)
        logger.info("published %s.%s", layer, table)
        return self.table(layer, table)

    def adopt(
        self,
        staging_dir: str,
        layer: str,
        table: str,
        columns: str,
        partition_by: str | Sequence[str] | None = None,
    ) -> None:
        """Commit staged Parquet files as the full contents of a table in an existing layer.

        The catalog entry is preserved unless the schema changes or the table is partitioned or
        managed.
        """
        name = self.table_name(layer, table)
        folder = self.folder(layer, table)
        registered = self.is_registered(layer, table)
        reuse_entry = (
            registered and not partition_by and self._is_plain(layer, table, columns)
        )
        is_version = posixpath.dirname(staging_dir) == folder
        if is_version:
            self.storage.touch(f"{staging_dir}/{_FINISHED_MARKER}")
        if registered and not reuse_entry:
            self._unregister(layer, table)
        if not is_version:
            self.storage.swap_in(staging_dir, folder)
        location = staging_dir if is_version else folder
        if reuse_entry:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            self._declare(layer, table, location, columns, partition_by)
        for child_name in self.storage.names(folder, "[^._]*") if is_version else ():
            if f"{folder}/{child_name}" != staging_dir:
                self.storage.discard(f"{folder}/{child_name}")

    def append(
        self, df: DataFrame, layer: str, table: str, delivery: str | None = None
    ) -> DataFrame:
        """Append rows to a table atomically, without modifying its existing data files.

        Columns are matched by name. New columns are added at the end with inferred types, and
        missing ones are filled with nulls. A lake type mismatch on an existing column is an error.
        A `delivery` ID makes the append idempotent: it is skipped if that ID is already loaded.
        """
        existing_df = self.find(layer, table)
        if existing_df is None:
            deliveries = [delivery] if delivery else []
            return self.store(
                with_inferred_types(df), layer, table, deliveries=deliveries
            )
        if delivery and self.holds(layer, table, delivery):
            return existing_df
        name = self.table_name(layer, table)
        partition_by = self.partition_columns(layer, table)
        df = align_to_table_schema(df, existing_df.schema)
        new_fields = StructType(
            df.schema.toNullable().fields[len(existing_df.columns) :]
        )
        with self.storage.staging() as staging_dir:
            _write(df, f"{staging_dir}/{ADDED}", partition_by)
            if new_fields:
                layout = {
                    "columns": df.schema.toNullable().toDDL(),
                    "partition_by": partition_by,
                }
                self.storage.write_text(
                    f"{staging_dir}/{_LAYOUT_FILE}", json.dumps(layout)
                )
            if delivery:
                self.storage.touch(
                    f"{staging_dir}/{_DELIVERY_PREFIX}{_validate_name(delivery)}"
                )
            with self.storage.merging(staging_dir, self.location(layer, table)):
                if new_fields:
                    self.spark.sql(
                        f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})"
                    )
                if partition_by:
                    self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)
        return self.table(layer, table)

    def holds(self, layer: str, table: str, delivery: str) -> bool:
        """Return whether `delivery` was loaded by the table's last overwrite or a later append."""
        return self.storage.exists(
            f"{self.location(layer, table)}/{_DELIVERY_PREFIX}{_validate_name(delivery)}"
        )

    def deliveries(self, layer: str, table: str) -> list[str]:
        """List the IDs of the deliveries loaded into a table."""
        markers = self.storage.names(
            self.location(layer, table), f"{_DELIVERY_PREFIX}*"
        )
        return [marker.removeprefix(_DELIVERY_PREFIX) for marker in markers]

    def create_managed(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Create a managed table, so `DROP TABLE` also deletes its files."""
        self.create_layer(layer)
        with self.storage.making(self.folder(layer, table)):
            df.write.saveAsTable(
                self.table_name(layer, table), "parquet", **PARQUET_OPTIONS
            )
        return self.table(layer, table)

    def replace_partitions(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: str,
        values: Collection,
        dense: bool = True,
    ) -> DataFrame:
        """Overwrite the partitions listed in `values` with `df`, leaving other files untouched.

        Partition values must be dates or numbers. If the job is interrupted while swapping
        partitions, the next `find` completes the swap.
        """
        existing_df = self.find(layer, table)
        if existing_df is None:
            return self.store(df, layer, table, partition_by, dense=dense)
        if self.partition_columns(layer, table) != [partition_by]:
            raise ValueError(f"{layer}.{table} is not partitioned by {partition_by}")
        name = self.table_name(layer, table)
        with self.storage.staging() as staging_dir:
            _write(df.to(existing_df.schema), staging_dir, partition_by, dense)
            written = self.storage.mark_partitions(staging_dir)
            to_drop = {f"{partition_by}={value}" for value in values}.difference(
                written
            )
            for partition in to_drop:
                self.storage.claim(f"{staging_dir}/{partition}")
            with self.storage.merging(staging_dir, self.location(layer, table)):
                if to_drop:
                    clauses = ", ".join(map(_partition_clause, to_drop))
                    self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clauses}")
                if written:
                    clauses = " ".join(map(_partition_clause, written))
                    self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(name)
        return self.table(layer, table)

    def drop_table(self, layer: str, table: str, with_files: bool = True) -> None:
        """Drop the catalog entry and, if `with_files` is true, remove the folder from the layer."""
        self._unregister(layer, table)
        if with_files:
            self.storage.discard(self.folder(layer, table))
        else:
            self._withdrawn.add(self.table_name(layer, table))

    # Catalog operations

    def is_registered(self, layer: str, table: str) -> bool:
        registered = self.spark.catalog.tableExists(self.table_name(layer, table))
        if registered:
            self._check_owns_schema(layer)
        return registered

    def register(self, layer: str, table: str) -> bool:
        """Register a table over its existing files. Return False if there are none."""
        name = self.table_name(layer, table)
        location = self.location(layer, table)
        self.storage.recover(location)
        if layout := self._layout(location):
            self.create_layer(layer)
            self._declare(layer, table, location, **layout)
            return True
        if all(
            entry.startswith(VERSION_PREFIX)
            for entry in self.storage.names(location, "[^._]*")
        ):
            return False
        self.create_layer(layer)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {_quote_sql_string(location)}"
        )
        if self.partition_columns(layer, table):
            self.spark.catalog.recoverPartitions(name)
        return True

    def register_new(self, layer: str, tables: Mapping[str, str]) -> None:
        """Register newly written table folders in an existing layer, using the given schemas.

        Each table takes one statement. Tables that share a schema are created `LIKE` the first one,
        which lets Spark skip the format lookup and the file listing.
        """
        templates: dict[str, str] = {}
        for table, columns in tables.items():
            name = self.table_name(layer, table)
            location = _quote_sql_string(self.folder(layer, table))
            template = templates.setdefault(columns, name)
            definition = (
                f"({columns}) USING parquet" if template == name else f"LIKE {template}"
            )
            statement = f"CREATE TABLE {name} {definition} LOCATION {location}"
            try:
                self.spark.sql(statement)
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                    raise
                self._unregister(layer, table)
                self.spark.sql(statement)

    def register_layer(self, layer: str) -> list[str]:
        """Register a layer's tables without modifying their files, e.g. to rebuild the catalog."""
        self.create_layer(layer)
        self.storage.recover(self.folder(layer))
        folders = list(
            filter(_NAME_PATTERN.fullmatch, self.storage.subfolders(self.folder(layer)))
        )
        results = map_concurrently(
            self.spark, lambda table: self.register(layer, table), folders
        )
        return [table for table, registered in zip(folders, results) if registered]

    def register_all(self) -> None:
        """Register the tables of every layer, for a session that starts with an empty catalog."""
        for layer in filter(
            _NAME_PATTERN.fullmatch, self.storage.subfolders(self.root)
        ):
            if layer not in FILE_AREAS:
                self.register_layer(layer)

    def layers(self) -> list[str]:
        """List this lake's registered layers, excluding system schemas and those of other lakes."""
        schemas = self.spark.catalog.listDatabases(f"{self.prefix}*")
        uris = {
            schema.name.removeprefix(self.prefix): schema.locationUri
            for schema in schemas
        }
        return sorted(
            layer
            for layer, uri in uris.items()
            if _is_same_location(uri, f"{self.root}/{layer}")
        )

    def tables(self, layer: str) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN `{self.schema_name(layer)}`").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def partition_columns(self, layer: str, table: str) -> list[str]:
        # DESCRIBE lists the partition columns last, under a separate header.
        rows = self.spark.sql(f"DESCRIBE {self.table_name(layer, table)}").collect()
        names = [row.col_name for row in rows]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def describe(self) -> DataFrame:
        """Return one row per column of every registered table, with its SQL type."""
        columns = [
            (layer, table, position, field.name, type_name(field.dataType))
            for layer in self.layers()
            for table in self.tables(layer)
            for position, field in enumerate(self.table(layer, table).schema, start=1)
        ]
        return create_local_df(
            self.spark,
            columns,
            "layer string, table_name string, position int, column_name string, data_type string",
        )

    @contextmanager
    def _next_version(self, layer: str, table: str) -> Iterator[str]:
        """Yield the output folder for a table's next version."""
        if not self.versioned:
            with self.storage.staging() as staging_dir:
                yield staging_dir
            return
        folder = self.folder(layer, table)
        names = self.storage.names(folder, f"{VERSION_PREFIX}*")
        latest_version = max(
            (int(name.removeprefix(VERSION_PREFIX)) for name in names), default=0
        )
        version_dir = f"{folder}/{VERSION_PREFIX}{latest_version + 1:09}"
        with self.storage.making(folder):
            self.storage.claim(version_dir)
        yield version_dir

    def _layout(self, location: str) -> dict | None:
        path = f"{location}/{_LAYOUT_FILE}"
        return (
            json.loads(self.storage.read_text(path))
            if self.storage.exists(path)
            else None
        )

    def _declare(
        self,
        layer: str,
        table: str,
        location: str,
        columns: str,
        partition_by: str | Sequence[str] | None,
    ) -> None:
        """Register a table in an existing layer with an explicit Spark schema, reading no files."""
        name = self.table_name(layer, table)
        keys = [partition_by] if isinstance(partition_by, str) else partition_by
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted_name, keys))})" if keys else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) "
            f"USING parquet {partitioning} LOCATION {_quote_sql_string(location)}"
        )
        if keys:
            self.spark.catalog.recoverPartitions(name)

    def _details(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.table_name(layer, table)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _is_plain(self, layer: str, table: str, columns: str) -> bool:
        """Return whether a registered table is external, unpartitioned and has the given schema."""
        details = self._details(layer, table)
        return (
            details["Type"] == "EXTERNAL"
            and "# Partition Information" not in details
            and self.table(layer, table).schema == StructType.fromDDL(columns)
        )

    def _points_at(self, layer: str, table: str) -> bool:
        return _is_same_location(
            self._details(layer, table)["Location"], self.location(layer, table)
        )

    def _command(self, statement: str) -> tuple[str, tuple[str, str] | None]:
        """Return a statement's plan node name and the lake table it creates or drops, if any."""
        plan = self.spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        if plan.nodeName() in ("DropTable", "CreateTableAsSelect"):
            target = plan.children().head()
            if target.nodeName() == "UnresolvedIdentifier":
                return plan.nodeName(), self._place_of(
                    target.nameParts().mkString(".").split(".")
                )
        return plan.nodeName(), None

    def _register_missing(self, error: AnalysisException) -> bool:
        """Register the table or layer that `error` reports as missing, if it exists in the lake."""
        error_params = error.getMessageParameters() or {}
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            table_ref = self._place_of(
                re.findall("`(.*?)`", error_params["relationName"])
            )
            should_skip = (
                not table_ref or self.table_name(*table_ref) in self._withdrawn
            )
            return not (
                should_skip or self.is_registered(*table_ref)
            ) and self.register(*table_ref)
        if error.getCondition() == "SCHEMA_NOT_FOUND":
            layer = self._layer_of(
                re.findall("`(.*?)`", error_params["schemaName"])[-1]
            )
            if layer and not self.spark.catalog.databaseExists(self.schema_name(layer)):
                self.create_layer(layer)
                return True
        return False

    def _place_of(self, name_parts: Sequence[str]) -> tuple[str, str] | None:
        defaults = [
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        ]
        *_, catalog, schema, table = (
            *defaults[: max(3 - len(name_parts), 0)],
            *name_parts,
        )
        layer = catalog.lower() == "spark_catalog" and self._layer_of(schema)
        return (
            (layer, table) if layer and _NAME_PATTERN.fullmatch(table.lower()) else None
        )

    def _layer_of(self, schema: str) -> str | None:
        layer = schema.lower().removeprefix(self.prefix)
        is_valid = schema.lower().startswith(self.prefix) and _NAME_PATTERN.fullmatch(
            layer
        )
        is_layer = (
            is_valid
            and layer not in FILE_AREAS
            and self.storage.exists(self.folder(layer))
        )
        return layer if is_layer else None

    def _check_owns_schema(self, layer: str) -> None:
        schema = self.schema_name(layer)
        location = self.spark.catalog.getDatabase(schema).locationUri
        if not _is_same_location(location, self.folder(layer)):
            raise ValueError(
                f"the schema {schema} belongs to {location}; give this lake a prefix"
            )

    def _unregister(self, layer: str, table: str) -> None:
        """Drop the catalog entry but keep the files, even for a managed table."""
        if not self.is_registered(layer, table):
            return
        name = self.table_name(layer, table)
        if self.spark.catalog.getTable(name).tableType != "MANAGED":
            self.spark.sql(f"DROP TABLE {name}")
            return
        partitions = []
        if self.partition_columns(layer, table):
            partitions = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        # Dropping a managed table deletes its location, so point it at an empty folder first.
        with self.storage.staging() as empty_dir:
            for clause in (
                "",
                *(_partition_clause(partition) for (partition,) in partitions),
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} {clause} SET LOCATION {_quote_sql_string(empty_dir)}"
                )
            self.spark.sql(f"DROP TABLE {name}")


def _write(
    df: DataFrame,
    folder: str,
    partition_by: str | Sequence[str] | None,
    dense: bool = True,
) -> None:
    options = PARQUET_OPTIONS if dense else {}
    df.write.options(**options).parquet(folder, "append", partition_by or None)


def _validate_name(name: str) -> str:
    """Check that a name is safe for SQL and paths, and lowercase it to match the catalog."""
    if not _NAME_PATTERN.fullmatch(name.lower()):
        raise ValueError(
            f"{name!r} is not a usable name: use letters, digits and inner _"
        )
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_path: str) -> str:
    levels = (level.split("=", 1) for level in partition_path.split("/"))
    values = (
        f"`{column}` = {_quote_sql_string(unquote(value))}" for column, value in levels
    )
    return f"PARTITION ({', '.join(values)})"


def _is_same_location(location_uri: str, folder: str) -> bool:
    return urlsplit(unquote(location_uri).rstrip("/")) == urlsplit(folder)
