import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.operators.constraints import ConstraintViolation
from starloom.schemas import Field, Table
from starloom.sources import catalog
from starloom.sources.warehouse import Warehouse
from starloom.storage import get_shared_folder
from tests.compare import assert_rows_equal, assert_sequential

PLACES = Table(
    "places",
    (
        Field("place_id", "bigint"),
        Field("name", "varchar(5)", required=True),
        Field("year", "int", default=2023),
    ),
    key="place_id",
)
VISITS = Table(
    "visits", (Field("name", "string"), Field("year", "int")), partition_by="year"
)


@pytest.fixture
def names(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "name string"
    )


def test_publish_casts_columns_assigns_ids_and_fills_defaults(spark, warehouse):
    places_df = warehouse.publish(
        PLACES, spark.range(100, numPartitions=7).selectExpr("id AS name")
    )
    assert places_df.dtypes == [
        ("place_id", "bigint"),
        ("name", "string"),
        ("year", "int"),
    ]
    assert_rows_equal(places_df, [(i + 1, str(i), 2023) for i in range(100)])
    assert warehouse.snapshot().declaration("places") == PLACES
    assert warehouse.unused_folders() == []


def test_parquet_files_contain_final_ids(spark, warehouse):
    warehouse.publish(
        PLACES,
        spark.range(100, numPartitions=7).filter("id > 40").selectExpr("id AS name"),
    )
    assert_sequential(spark.read.parquet(f"{warehouse.root}/places"), "place_id")


def test_load_commits_tables_atomically(warehouse, names):
    with warehouse.load() as load:
        load.replace("first", names("a"))
        load.replace("second", load.table("first"))
        assert warehouse.snapshot().table_names == []
    assert warehouse.snapshot().table_names == ["first", "second"]


def test_constraint_violation_rolls_back_load_without_orphan_files(warehouse, names):
    warehouse.publish(PLACES, names("old"))
    with pytest.raises(ConstraintViolation) as exc_info, warehouse.load(
        rebuild=True
    ) as load:
        load.replace("other", names("new"))
        load.replace(PLACES, names("fits", "ééééé", "too long", None, None))
    assert exc_info.value.breaches == {
        "places.name is null": 2,
        "places.name is longer than 5": 1,
    }
    assert warehouse.snapshot().table_names == ["places"]
    assert_rows_equal(warehouse.table("places"), [(1, "old", 2023)])
    assert warehouse.unused_folders() == []


def test_rebuild_drops_tables_but_old_snapshot_stays_readable(warehouse, names):
    warehouse.publish("old", names("a"))
    old_snapshot = warehouse.snapshot()
    with warehouse.load(rebuild=True) as load:
        load.replace("new", names("b"))
    with pytest.raises(LookupError):
        warehouse.table("old")
    assert_rows_equal(old_snapshot.table("old"), [("a",)])
    assert warehouse.unused_folders() == [
        old_snapshot.path("old", *old_snapshot.folders("old"))
    ]


def test_second_commit_of_concurrent_loads_fails(warehouse, names):
    with pytest.raises(FileExistsError), warehouse.load() as slower_load:
        slower_load.replace("table", names("slower"))
        warehouse.publish("table", names("faster"))
    assert_rows_equal(warehouse.table("table"), [("faster",)])
    assert warehouse.unused_folders() == []


def test_empty_append_creates_no_new_version(warehouse, names):
    warehouse.publish(PLACES, names("a"))
    with warehouse.load() as load:
        load.append(PLACES, names(), first_id=2)
    assert warehouse.snapshot().version == 1


def test_replace_partition_preserves_files_of_other_partitions(spark, warehouse, names):
    warehouse.publish(
        VISITS, spark.createDataFrame([("a", 23), ("b", 2023), ("c", None)], VISITS.ddl)
    )
    folders_before = set(warehouse.snapshot().folders("visits"))
    with warehouse.load() as load:
        load.replace_partition(VISITS, 23, names("d"))
    assert_rows_equal(warehouse.table("visits"), [("d", 23), ("b", 2023), ("c", None)])
    assert len(folders_before & set(warehouse.snapshot().folders("visits"))) == 2


def test_compaction_merges_appends_and_preserves_rows_and_ids(warehouse, names):
    for first_id, name in ((1, "a"), (5, "b")):
        with warehouse.load() as load:
            load.append(PLACES, names(name), first_id)
    compacted = warehouse.compact()
    assert len(compacted.folders("places")) == 1
    assert_rows_equal(compacted.table("places"), [(1, "a", 2023), (5, "b", 2023)])
    assert warehouse.compact().version == compacted.version


def test_reclaim_deletes_only_expired_versions_and_abandoned_loads(
    spark, warehouse, names, tmp_path
):
    for name in "abc":
        warehouse.publish("table", names(name))
    abandoned_load = warehouse.load()
    abandoned_load.replace("table", names("stopped"))
    abandoned_load.abandon()
    unrelated_file = tmp_path / "warehouse" / "notes" / "load=mine" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with warehouse.load() as active_load:
        active_load.replace("other", names("running"))
        assert warehouse.reclaim(keep_versions=2) == [
            active_load.path("other", *active_load.folders("other"))
        ]
    assert_rows_equal(
        spark.read.parquet(f"{warehouse.root}/table").select("name"), ["b", "c"]
    )
    assert_rows_equal(warehouse.snapshot(2).table("table"), ["b"])
    assert_rows_equal(warehouse.table("other"), [("running",)])
    assert warehouse.drop() == []
    assert unrelated_file.exists() and not list(
        (tmp_path / "warehouse").rglob("*.parquet")
    )


def test_drop_lists_but_does_not_delete_files_from_earlier_run(
    spark, warehouse, names, tmp_path
):
    warehouse.publish("table", names("a"))
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "inherited"))
    )
    remaining_paths = copied_warehouse.drop()
    assert len(remaining_paths) == 2 and all(
        Path(path.removeprefix("file:")).exists() for path in remaining_paths
    )


def test_replace_export_does_not_overwrite_non_export_folder(warehouse, tmp_path):
    (tmp_path / "warehouse" / "theirs").mkdir(parents=True)
    with pytest.raises(
        FileExistsError, match="not an export"
    ), warehouse.load() as load:
        load.replace_export("theirs", print)


def test_scratch_tables_use_shared_folder_and_are_deleted_after_load(
    spark, warehouse, names
):
    shared_dir = Path(get_shared_folder(spark))
    assert shared_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(shared_dir.iterdir())
    with warehouse.load() as load:
        load.scratch.keep(names("a"))
        assert set(shared_dir.iterdir()) > entries_before
    assert set(shared_dir.iterdir()) == entries_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_warehouse_path_supports_special_characters(spark, tmp_path, names):
    warehouse = Warehouse(spark, f"{tmp_path}/year=1/it's é/")
    warehouse.publish(PLACES, names("a"))
    catalog.register_database(warehouse, "awkward_path")
    assert_rows_equal(spark.table("awkward_path.places"), [(1, "a", 2023)])


def test_register_database_records_declared_types_partitions_and_statistics(
    spark, warehouse, names
):
    visits = [("a", 2022), ("b", None)]
    with warehouse.load() as load:
        load.replace(PLACES, names("a", "a", "b"))
        load.replace(VISITS, spark.createDataFrame(visits, VISITS.ddl))
        load.replace("nothing", names())
    catalog.register_database(warehouse, "declared")
    assert_rows_equal(spark.table("declared.visits"), visits)
    row_counts_df = catalog.describe_database(
        spark, "declared", ["places", "visits", "nothing"]
    )
    assert_rows_equal(row_counts_df, [("places", 3), ("visits", 2), ("nothing", 0)])
    ddl = spark.sql("SHOW CREATE TABLE declared.places").first()[0]
    assert "VARCHAR(5)" in ddl and "DEFAULT 2023" in ddl
    assert (
        dict(spark.sql("DESCRIBE EXTENDED declared.places name").collect())[
            "distinct_count"
        ]
        == "2"
    )


def test_register_database_syncs_catalog_after_rebuild(spark, warehouse, names):
    old_df = warehouse.publish("old", names("a"))
    catalog.register_database(warehouse, "rebuilt")
    with warehouse.load(rebuild=True) as load:
        load.replace("new", names("b"))
    catalog.register_database(warehouse, "rebuilt")
    assert [
        table.name
        for table in spark.catalog.listTables("rebuilt")
        if not table.isTemporary
    ] == ["new"]
    assert_rows_equal(old_df, [("a",)])


def test_register_database_does_not_replace_tables_it_does_not_own(
    spark, warehouse, names
):
    spark.sql("CREATE DATABASE occupied")
    names("theirs").write.saveAsTable("occupied.places")
    warehouse.publish(PLACES, names("ours"))
    with pytest.raises(ValueError, match="do not belong"):
        catalog.register_database(warehouse, "occupied")
    assert_rows_equal(spark.table("occupied.places"), [("theirs",)])
