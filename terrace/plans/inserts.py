"""Insert rows into the source, enforcing not-null, primary key and foreign key constraints.

Generated keys continue from a table's maximum key, so only one job may insert into it at a time.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.ordering import with_running_totals
from terrace.plans.messages import ACCEPTED, SENDING_ORDER, judge_lines, judge_orders
from terrace.scratch import materialize
from terrace.session import create_local_df, run_concurrently
from terrace.shop import PRIMARY_KEYS
from terrace.sources.extracts import Source, WritableSource
from terrace.sources.lake import Lake

logger = logging.getLogger(__name__)

ACCEPTED_ORDERS_TABLE = ("bronze", "accepted_orders")
INSERTED_LINES_TABLE = ("bronze", "inserted_order_items")
_LOAD_KEY_COLUMN = "first_key"


def validate_orders(lake: Lake, source: Source, messages: DataFrame) -> DataFrame:
    """Validate order messages, publish the accepted orders and quarantine the rest."""
    validated = materialize(
        judge_orders(messages, source.read("customers"), source.read("orders"))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.store(_filter_accepted(validated), *ACCEPTED_ORDERS_TABLE),
        lambda: _quarantine_rejected(lake, validated, "new_orders"),
    )
    return validated


def insert_orders(lake: Lake, source: WritableSource, messages: DataFrame) -> None:
    """Insert each new order from its earliest valid message. Existing orders are never updated."""
    validate_orders(lake, source, messages)
    source.append(lake.table(*ACCEPTED_ORDERS_TABLE).drop(*SENDING_ORDER), "orders")


def insert_lines(lake: Lake, source: WritableSource, messages: DataFrame) -> DataFrame:
    """Insert valid order lines with sequential keys, in the order they were sent.

    Keys are logged in the lake before writing to the source, so retries are idempotent: logged
    messages keep their keys, and interrupted inserts are completed. Returns the log of all lines
    inserted so far, with their message IDs.
    """
    validated = materialize(
        judge_lines(messages, source.read("orders"), source.read("products"))
    )
    source_max_key, _ = run_concurrently(
        lake.spark,
        lambda: _get_max_key(source.read("order_items"), "order_item_id"),
        lambda: _quarantine_rejected(lake, validated, "new_order_items"),
    )
    new_lines = _filter_accepted(validated)
    max_key = source_max_key
    if (insert_log := lake.find(*INSERTED_LINES_TABLE)) is not None:
        new_lines = new_lines.join(insert_log, "message_id", "left_anti")
        max_key = max(
            max_key, _get_max_key(insert_log, "order_item_id", default=max_key)
        )
    keyed_lines = with_running_totals(
        new_lines, SENDING_ORDER, {"number": F.lit(1)}
    ).select(
        (F.col("number") + max_key).alias("order_item_id"),
        *messages.drop("sent_at").columns,
        F.lit(max_key + 1).cast("bigint").alias(_LOAD_KEY_COLUMN),
    )
    insert_log = lake.replace_partitions(
        keyed_lines, *INSERTED_LINES_TABLE, _LOAD_KEY_COLUMN, [max_key + 1]
    )
    pending_lines = insert_log.where(F.col(_LOAD_KEY_COLUMN) > source_max_key)
    source.append(pending_lines.drop("message_id", _LOAD_KEY_COLUMN), "order_items")
    return insert_log.drop(_LOAD_KEY_COLUMN)


def insert_row(
    source: WritableSource,
    table: str,
    values: Mapping[str, object],
    now: datetime | None = None,
) -> int:
    """Insert a single row and return its generated key. `created_at` defaults to `now`."""
    existing_df = source.read(table)
    key = PRIMARY_KEYS[table]
    columns = [name.lower() for name in existing_df.columns]
    if unknown := set(values) - (set(columns) - {key}):
        raise ValueError(f"{table} takes no value for {sorted(unknown)}")
    row = {
        "created_at": now or datetime.now(),
        **values,
        key: _get_max_key(existing_df, key) + 1,
    }
    if missing := [name for name in columns if row.get(name) is None]:
        raise ValueError(f"{table} requires a value for {missing}")
    for parent, parent_key in PRIMARY_KEYS.items():
        if parent_key in values:
            matches = source.read(parent).where(F.col(parent_key) == row[parent_key])
            if matches.isEmpty():
                raise ValueError(f"{parent} has no {parent_key} {row[parent_key]}")
    row_df = create_local_df(
        source.spark, [[row[name] for name in columns]], existing_df.schema
    )
    source.append(row_df, table)
    return row[key]


def _get_max_key(df: DataFrame, key: str, default: int = 0) -> int:
    return df.agg(F.coalesce(F.max(key), F.lit(default))).first()[0]


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == ACCEPTED).drop("deliveries", "verdict")


def _quarantine_rejected(lake: Lake, validated: DataFrame, table: str) -> None:
    rejected = lake.store(
        validated.where(F.col("verdict") != ACCEPTED), "quarantine", table
    )
    logger.info("%d messages were refused; see quarantine.%s", rejected.count(), table)
