from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from terrace import Lake
from terrace.functions.types import SchemaMismatch
from terrace.plans.upkeep import compact_table, restore_catalog
from terrace.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    materialize_with_cleanup,
    short_lived_scratch,
)
from terrace.sources.storage import Storage
from tests.support import (
    simulate_restart,
    collect_multiset,
    list_data_files,
    to_local_path,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_stored_types_equal_registered_types(lake, frame):
    published = lake.publish(
        frame("id bigint, n string", (1, "2")), "any_layer", "t", "n INTEGER"
    )
    (file,) = list_data_files(lake.folder("any_layer", "t"))
    assert published.dtypes == [("n", "int")]
    assert pq.read_schema(file).types == ["int32"]


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark, lake):
    lake.create_managed(spark.range(5), "silver", "t")
    first_files = list_data_files(lake.folder("silver", "t"))
    lake.publish(lake.table("silver", "t").selectExpr("id * 2 AS twice"), "silver", "t")
    lake.publish(lake.read_files("silver", "t").where("twice > 5"), "silver", "t")
    assert collect_multiset(lake.table("silver", "t")) == {(6,): 1, (8,): 1}
    assert not first_files & list_data_files(lake.root)


def test_a_failed_write_leaves_the_old_version(lake, frame):
    lake.publish(frame("n int", (1,)), "bronze", "t")
    files = list_data_files(lake.root)
    with pytest.raises(
        PySparkException, match="column n is declared integer but holds many"
    ):
        lake.publish(
            frame("n string", ("2",), ("many",)).repartition(2), "bronze", "t", "n INT"
        )
    assert collect_multiset(lake.table("bronze", "t")) == {(1,): 1}
    assert list_data_files(lake.root) == files


@pytest.mark.parametrize("create", [Lake.store, Lake.create_managed])
def test_dropping_with_and_without_files(spark, lake, create):
    create(lake, spark.range(3), "bronze", "t")
    create(lake, spark.range(2), "bronze", "t_too")
    lake.drop_table("bronze", "t", with_files=False)
    assert lake.read_files("bronze", "t").count() == 3
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        lake.sql("SELECT * FROM ${bronze}.t")
    for _ in range(2):
        lake.drop_table("bronze", "t")
    assert list_data_files(lake.root) == list_data_files(lake.folder("bronze", "t_too"))
    assert lake.table("bronze", "t_too").count() == 2


def test_the_catalog_gets_no_chance_to_delete_partitions_that_it_owns(lake):
    lake.create_layer("gold")
    lake.sql(
        "CREATE TABLE ${gold}.t USING parquet PARTITIONED BY (a, b) AS "
        "SELECT * FROM VALUES (1, 'x/y', 2), (3, NULL, 4) AS t (n, a, b)"
    )
    lake.drop_table("gold", "t", with_files=False)
    assert collect_multiset(lake.read_files("gold", "t")) == {
        (1, "x/y", 2): 1,
        (3, None, 4): 1,
    }


def test_files_of_an_earlier_run_are_retired_and_never_deleted(spark, lake, later_run):
    for table in ("replaced", "dropped"):
        lake.store(spark.range(3), "bronze", table)
    names = {file.name for file in list_data_files(lake.root)}
    later_run()
    assert lake.store(spark.range(1), "bronze", "replaced").count() == 1
    lake.drop_table("bronze", "dropped")
    assert {file.name for file in list_data_files(f"{lake.root}/_retired")} == names
    assert lake.storage.subfolders(lake.folder("bronze")) == ["replaced"]


def test_a_swap_that_was_stopped_halfway_is_rolled_back(lake, frame):
    rows = frame("n int, month date", (1, JANUARY), (2, FEBRUARY))
    lake.store(rows, "bronze", "whole")
    lake.store(rows, "bronze", "parts", partition_by="month")
    for path in ("whole", f"parts/month={JANUARY}"):
        folder = to_local_path(lake.folder("bronze")) / path
        folder.rename(folder.with_name(f".previous.{folder.name}"))
    restarted = simulate_restart(lake)
    assert restarted.register_layer("bronze") == ["parts", "whole"]
    assert collect_multiset(restarted.table("bronze", "whole")) == collect_multiset(
        restarted.table("bronze", "parts")
    )
    assert collect_multiset(restarted.table("bronze", "whole")) == collect_multiset(
        rows
    )


def test_replacing_partitions_fills_empties_and_spares_them(lake, frame):
    schema = "n int, month date"
    lake.store(
        frame(schema, (1, JANUARY), (2, FEBRUARY)), "silver", "t", partition_by="month"
    )
    january = list_data_files(f"{lake.folder('silver', 't')}/month={JANUARY}")
    replaced = simulate_restart(lake).replace_partitions(
        frame(schema, (3, MARCH)), "silver", "t", "month", [FEBRUARY, MARCH]
    )
    assert (
        collect_multiset(replaced)
        == collect_multiset(lake.read_files("silver", "t"))
        == {(1, JANUARY): 1, (3, MARCH): 1}
    )
    assert january < list_data_files(lake.root)


def test_partitions_cannot_be_replaced_in_a_table_without_them(lake, frame):
    rows = lake.store(frame("n int, month date", (1, JANUARY)), "silver", "t")
    with pytest.raises(ValueError, match="not partitioned"):
        lake.replace_partitions(rows, "silver", "t", "month", [JANUARY])


def test_restoring_the_catalog_changes_no_file(spark, lake, frame):
    spark.range(4).write.parquet(lake.folder("bronze", "numbers"))
    frame("word string, n int").write.parquet(lake.folder("bronze", "empty"))
    lake.storage.touch(f"{lake.folder('bronze')}/.keep")
    lake.storage.touch(f"{lake.folder('bronze', 'unfinished')}/_temporary/part-0")
    files = list_data_files(lake.root)
    for _ in range(2):
        restored = restore_catalog(lake, "bronze")
        assert set(collect_multiset(restored)) == {
            ("numbers", 1, 4, 3),
            ("empty", 2, 0, None),
        }
    assert list_data_files(lake.root) == files


def test_statements_run_in_order_and_stop_at_the_first_error(lake):
    lake.create_layer("gold")
    with pytest.raises(PySparkException, match="boom"):
        lake.run_sql(
            "CREATE TABLE ${gold}.a USING parquet AS SELECT 1 AS n",
            "SELECT raise_error('boom') FROM ${gold}.a",
            "CREATE TABLE ${gold}.b USING parquet AS SELECT 2 AS n",
        )
    assert lake.tables("gold") == ["a"]
    assert lake.sql("SELECT n + :more FROM ${gold}.a", more=2).first()[0] == 3


@pytest.mark.parametrize(
    "name", ["", "..", "a/b", "a b", "t; DROP TABLE x", "_staging"]
)
def test_unsafe_names_are_refused(lake, name):
    with pytest.raises(ValueError, match="not a usable name"):
        lake.drop_table("bronze", name)


def test_intermediate_results_go_to_the_shared_checkpoint_folder(spark):
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        str(to_local_path(shared)) in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_results_are_given_back_and_others_stay(spark):
    kept = materialize(spark.range(3))
    with short_lived_scratch(spark):
        files = materialize(kept).inputFiles()
    assert files and not any(to_local_path(file).exists() for file in files)
    assert materialize(kept).count() == 3


def test_only_the_outcome_of_some_steps_stays(spark):
    passing = []

    def steps():
        passing.append(materialize(spark.range(3)))
        return passing[0].where("id > 0")

    assert materialize_with_cleanup(spark, steps).count() == 2
    assert not any(to_local_path(file).exists() for file in passing[0].inputFiles())
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_compacting_keeps_rows_and_partitions(spark, lake):
    rows = spark.range(40, numPartitions=8).selectExpr("id", "id % 2 AS half")
    lake.store(rows, "bronze", "t", partition_by="half")
    compacted = compact_table(simulate_restart(lake), "bronze", "t")
    assert (compacted.dtypes, collect_multiset(compacted)) == (
        rows.dtypes,
        collect_multiset(rows),
    )
    assert sorted(file.parent.name for file in list_data_files(lake.root)) == [
        "half=0",
        "half=1",
    ]


def test_compacting_aims_at_the_target_size_and_then_rests(spark, lake):
    rows = spark.range(60_000, numPartitions=12).selectExpr(
        "id", "xxhash64(id) AS `a.b`"
    )
    lake.store(rows, "bronze", "t", deliveries=["monday"])
    target = sum(file.stat().st_size for file in list_data_files(lake.root)) * 2 // 5
    assert collect_multiset(
        compact_table(lake, "bronze", "t", target)
    ) == collect_multiset(rows)
    files = list_data_files(lake.root)
    compact_table(lake, "bronze", "t", target)
    assert len(files) == 3 and list_data_files(lake.root) == files
    assert lake.holds("bronze", "t", "monday")


def test_a_versioned_table_answers_at_every_step_of_a_republish(
    spark, lake, monkeypatch
):
    lake = Lake(spark, lake.root, lake.prefix, versioned=True)
    lake.store(spark.range(3), "gold", "t")
    seen = []

    def watched(step):
        def step_then_read(*arguments):
            step(*arguments)
            seen.append(lake.table("gold", "t").count())

        return step_then_read

    with monkeypatch.context() as patch:
        for step in (Storage.touch, Storage.discard):
            patch.setattr(Storage, step.__name__, watched(step))
        patch.delattr(Storage, "_move")
        lake.store(lake.table("gold", "t").union(spark.range(2)), "gold", "t")
    assert seen == [3, 3, 5]
    assert {file.parent.name for file in list_data_files(lake.root)} == {
        "version-000000002"
    }

    with pytest.raises(PySparkException, match="boom"):
        lake.store(
            spark.range(1).where("assert_true(id > 0, 'boom') IS NULL"), "gold", "t"
        )
    assert lake.read_files("gold", "t").count() == 5
    simulate_restart(lake).append(spark.range(1), "gold", "t")
    simulate_restart(lake).store(
        lake.require("gold", "t").selectExpr("id AS n"), "gold", "t"
    )
    assert lake.require("gold", "t").where("n = 0").count() == 3


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_appending_widens_a_table_and_keeps_its_files(lake, frame, partition_by):
    first = frame("n int, old string, month date", (1, "x", JANUARY))
    lake.store(first, "bronze", "t", partition_by)
    files = list_data_files(lake.root)
    with pytest.raises(SchemaMismatch, match="column n holds integer, not varchar"):
        lake.append(frame("n string, new int", ("2", 2)), "bronze", "t")
    later = frame(
        "`a.b` float, month date, N smallint", (0.5, JANUARY, 2), (None, MARCH, 3)
    )
    for _ in range(2):
        appended = lake.append(later, "bronze", "t", delivery="tuesday")
    wanted = {
        (1, "x", JANUARY, None): 1,
        (2, None, JANUARY, 0.5): 1,
        (3, None, MARCH, None): 1,
    }
    restored = simulate_restart(lake).require("bronze", "t")
    for rows in (appended, lake.read_files("bronze", "t"), restored):
        assert collect_multiset(rows.select("n", "old", "month", "`a.b`")) == wanted
    assert files < list_data_files(lake.folder("bronze", "t"))


def test_a_merge_that_stops_between_partitions_is_completed(lake, frame, monkeypatch):
    schema = "n int, month date"
    swap_in = Storage.swap_in
    lake.store(
        frame(schema, (1, JANUARY), (2, FEBRUARY)), "silver", "t", partition_by="month"
    )

    def swap_and_die(*arguments):
        swap_in(*arguments)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Storage, "swap_in", swap_and_die)
        rows = frame(schema, (3, JANUARY), (4, MARCH))
        lake.replace_partitions(
            rows, "silver", "t", "month", [JANUARY, FEBRUARY, MARCH]
        )
    assert collect_multiset(lake.require("silver", "t")) == {
        (3, JANUARY): 1,
        (4, MARCH): 1,
    }
