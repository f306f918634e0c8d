"""Helpers that the tests share."""

import math
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from terrace import Lake


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_input_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(folder: str) -> set[Path]:
    return set(to_local_path(folder).rglob("part-*"))


def simulate_restart(lake: Lake) -> Lake:
    """The same lake as a new session finds it: the files are there, the catalog knows nothing."""
    return Lake(lake.spark, lake.root, f"again{uuid.uuid4().hex[:8]}_", lake.versioned)


@contextmanager
def dying_after_writing(*table: str) -> Iterator[None]:
    """Expect the enclosed job to lose its power just after it has written this table."""

    def then_die(write):
        def write_and_die(lake, rows, *place, **options):
            written = write(lake, rows, *place, **options)
            if place[:2] == table:
                raise RuntimeError("power cut")
            return written

        return write_and_die

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        for write in (Lake.store, Lake.append, Lake.replace_partitions):
            patch.setattr(Lake, write.__name__, then_die(write))
        yield


@contextmanager
def out_of_reach(files: set[Path]) -> Iterator[None]:
    """Spoil these files, so that the enclosed job fails if it reads, replaces or removes one."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.read_bytes() == bytes(len(content))
        file.write_bytes(content)


def run_queries_concurrently(
    request, run: Callable[..., DataFrame]
) -> dict[object, Future[pa.Table]]:
    """For a fixture: `run` the `query` of every selected test that uses it, several at a time.

    A job on a few rows mostly waits, so one after another they would leave the machine idle.
    """
    users = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda chosen: run(chosen).toArrow(), query)
            for query in (test.callspec.params["query"] for test in users)
        }


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return Spark's figures for each of its stages."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
    stages = {stage for one in jobs for stage in one.stageIds}
    return [
        store.lastStageAttempt(stage) for stage in stages if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def collect_multiset(rows: DataFrame) -> Counter:
    """A DataFrame's rows as tuples, each with the number of times it occurs."""
    return Counter(map(tuple, rows.collect()))


def run_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, folder: str, sql: str) -> None:
    """The same columns, types and rows, in any order. Only ratios may differ in the last digits."""
    expected = run_duckdb(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_first = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in exact_first]
    actual = actual.sort_by(order)
    expected = expected.sort_by(order)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for got, wanted in zip(
                actual[name].to_pylist(), expected[name].to_pylist()
            ):
                assert got == wanted or _is_close(
                    got, wanted
                ), f"{name}: {got!r} is not {wanted!r}"


def reference_normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    unmarked = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return re.sub(r"[ \t\n\r\f\v]+", " ", unmarked.lower()).strip(" ")


def reference_edit_distance(left: str, right: str) -> int:
    above = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        costs = [row]
        for column, b in enumerate(right):
            costs.append(
                min(above[column] + (a != b), above[column + 1] + 1, costs[-1] + 1)
            )
        above = costs
    return above[-1]


def _is_close(got: object, wanted: object) -> bool:
    floats = isinstance(got, float) and isinstance(wanted, float)
    return floats and math.isclose(got, wanted, rel_tol=1e-12)
