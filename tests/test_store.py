"""Publishing is atomic in both file storage and the catalog."""

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from orderhouse import Lake
from orderhouse.plans import layers, loading, upkeep
from orderhouse.schema import LEGACY_STAGING_SCHEMA
from orderhouse.session import CHECKPOINT_SETTING, materialize, new_scratch_path
from orderhouse.sources.lake import STAGED_ORDERS
from tests.support import (
    DAY_1,
    DAY_2,
    INGESTION_TIMESTAMP,
    create_df,
    get_physical_plan,
    collect_rows,
    create_staged_df,
    make_staged_row,
    collect_values,
)


def test_written_rows_are_invisible_until_published(spark, lake):
    layers.create_layers(lake)
    snapshot = lake.staging.snapshot()
    written_files = lake.staging.write(STAGED_ORDERS, create_staged_df(spark, {}))
    assert lake.staged_orders().count() == 0
    snapshot.publish(written_files)
    assert Lake(spark, lake.root).staged_orders().count() == 1


def test_failed_write_leaves_table_unchanged(spark, lake):
    store = lake.report("numbers")
    store.save("numbers", spark.range(3))
    failing_df = spark.range(8).withColumn(
        "id", expr("if(id = 7, raise_error('lost'), id)")
    )
    with pytest.raises(PySparkException):
        store.save("numbers", failing_df)
    assert collect_values(store.read("numbers"), "id") == [0, 1, 2]


def test_reader_snapshot_is_isolated_from_overwrite(spark, lake):
    store = lake.report("numbers")
    original_df = store.save("numbers", spark.range(3))
    store.save("numbers", spark.range(1))
    assert (original_df.count(), store.read("numbers").count()) == (3, 1)


def test_publish_from_stale_snapshot_fails(spark, lake):
    store = lake.report("numbers")
    stale_snapshot = store.snapshot()
    store.save("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_snapshot.publish(store.write_as("numbers", spark.range(1)))
    assert store.read("numbers").count() == 3


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.facts()


def test_date_filter_prunes_file_and_catalog_partitions(spark, catalog_lake):
    layers.import_staging(
        catalog_lake, create_staged_df(spark, {}, {"load_date": DAY_2})
    )
    catalog_df = spark.table(f"{catalog_lake.catalog_schema('staging')}.stg_orders")
    for df in (catalog_lake.staged_orders(), catalog_df):
        filtered_df = df.filter(col("load_date") == DAY_2).select("order_id")
        assert filtered_df.count() == 1
        assert "PartitionFilters: [isnotnull" in get_physical_plan(filtered_df)
        assert "DataFilters: []" in get_physical_plan(filtered_df)


def test_catalog_tracks_latest_version_and_drops_old_partitions(spark, catalog_lake):
    table_name = f"{catalog_lake.catalog_schema('staging')}.stg_orders"
    for order_id in "abcd":
        loading.replace_load_dates(
            catalog_lake, create_staged_df(spark, {"order_id": order_id}), [DAY_1]
        )
        assert collect_values(spark.table(table_name), "order_id") == [order_id]
    assert spark.sql(f"SHOW PARTITIONS {table_name}_versions").count() == 2
    assert collect_values(
        catalog_lake.staging.snapshot(1)[STAGED_ORDERS].read(), "order_id"
    ) == ["a"]


def test_create_layers_restores_missing_catalog_entries(spark, catalog_lake):
    layers.import_staging(Lake(spark, catalog_lake.root), create_staged_df(spark, {}))
    layers.create_layers(catalog_lake)
    assert (
        spark.table(f"{catalog_lake.catalog_schema('staging')}.stg_orders").count() == 1
    )
    assert spark.catalog.databaseExists(catalog_lake.catalog_schema("mart"))


def test_second_lake_cannot_reuse_catalog_schema(spark, catalog_lake, tmp_path):
    layers.create_layers(catalog_lake)
    with pytest.raises(ValueError, match="another catalog prefix"):
        layers.create_layers(Lake(spark, str(tmp_path), catalog_lake.catalog_prefix))


def test_migration_preserves_values_and_is_idempotent(spark, catalog_lake):
    legacy_df = create_df(
        spark, [make_staged_row(items_in_order=-3)], LEGACY_STAGING_SCHEMA
    )
    layers.import_staging(catalog_lake, legacy_df)
    migrated = layers.migrate_staging(catalog_lake)
    assert layers.migrate_staging(catalog_lake).version == migrated.version

    catalog_df = spark.table(f"{catalog_lake.catalog_schema('staging')}.stg_orders")
    assert collect_rows(catalog_df, "items_in_order", "loaded_at") == [
        ("-3", INGESTION_TIMESTAMP)
    ]
    files_before = catalog_lake.staging.snapshot(migrated.version - 1)[STAGED_ORDERS]
    assert collect_values(files_before.read(), "items_in_order") == [-3]


def test_migration_skips_missing_columns(spark, lake):
    legacy_df = create_df(
        spark, [make_staged_row(items_in_order=2)], LEGACY_STAGING_SCHEMA
    ).drop("customer_id")
    layers.import_staging(lake, legacy_df)
    layers.migrate_staging(lake)
    assert lake.staged_orders().columns == legacy_df.columns
    assert collect_values(lake.staged_orders(), "items_in_order") == ["2"]


def test_catalog_prefix_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Lake(spark, str(tmp_path), "a; b")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert new_scratch_path(spark).startswith(tempfile.gettempdir())
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(spark)


def test_compaction_preserves_rows_and_leaves_small_folders_unreferenced(spark, lake):
    loading.append_staged(lake, create_staged_df(spark, {"load_date": DAY_2}))
    for order_id in "abc":
        loading.append_staged(lake, create_staged_df(spark, {"order_id": order_id}))
    files_before = lake.staging.snapshot()[STAGED_ORDERS]
    upkeep.compact(lake.staging, max_folders=2)
    files_after = lake.staging.snapshot()[STAGED_ORDERS]
    assert collect_rows(files_after.read()) == collect_rows(files_before.read())
    assert (len(files_after.folders), files_after.only([DAY_2])) == (
        2,
        files_before.only([DAY_2]),
    )

    assert upkeep.find_unused_folders(lake.staging, keep_versions=2) == []
    small_folders = [
        f"{files_before.location}/{folder}"
        for folder in files_before.only([DAY_1]).folders
    ]
    assert upkeep.find_unused_folders(lake.staging, keep_versions=1) == sorted(
        small_folders
    )
