"""Tests that loads overwrite date partitions, resume and are idempotent. Bad values are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest

from orderhouse import Lake
from orderhouse.plans import landing, layers, loading
from orderhouse.schema import SOURCE_NAMES
from orderhouse.sources.lake import STAGED_ORDERS
from orderhouse.sources.tables import read_uploads
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_export_csv,
    create_raw_df,
    collect_rows,
    create_staged_df,
    stopped_before_publishing,
    make_upload_row,
    create_uploads_df,
    collect_values,
)


@pytest.fixture
def loaded(spark, lake):
    """Return a lake with one staged order on each of two load dates."""
    existing_df = create_staged_df(
        spark, {"order_id": "old 1"}, {"order_id": "old 2", "load_date": DAY_2}
    )
    layers.import_staging(lake, existing_df)
    return lake


def get_staged_order_ids(lake):
    return collect_values(lake.staged_orders(), "order_id")


def test_load_is_idempotent_and_overwrites_only_target_partition(spark, loaded):
    uploads_df = create_uploads_df(
        spark,
        make_upload_row(1, make_export_csv({}, {})),
        make_upload_row(2, make_export_csv({}), DAY_2),
    )
    landing.land_order_files(loaded, uploads_df)
    other_partition = loaded.staging.snapshot()[STAGED_ORDERS].only([DAY_2])
    for _ in range(2):
        load_results_df = loading.load_files(loaded, [DAY_1])
        assert collect_rows(load_results_df, "load_date", "status", "source_rows") == [
            (DAY_1, "loaded", 2)
        ]
        assert get_staged_order_ids(loaded) == ["O1", "O1", "old 2"]
    assert loaded.staging.snapshot()[STAGED_ORDERS].only([DAY_2]) == other_partition

    new_orders_df = loaded.staged_orders().filter("order_id = 'O1'")
    ((source_file, loaded_at),) = set(
        collect_rows(new_orders_df, "source_file_name", "loaded_at")
    )
    assert source_file == "raw/orders/load_date=2026-07-01/orders.csv"
    assert abs(datetime.now(UTC) - loaded_at) < timedelta(minutes=30)


@pytest.mark.parametrize(
    "text", ["", make_export_csv(), make_export_csv(columns=SOURCE_NAMES[1:])]
)
def test_load_without_records_clears_partition(spark, loaded, text):
    landing.land_order_files(loaded, create_uploads_df(spark, make_upload_row(1, text)))
    assert collect_values(loading.load_files(loaded), "status") == ["loaded"]
    assert get_staged_order_ids(loaded) == ["old 2"]


@pytest.mark.parametrize(
    ("content", "reasons"),
    [
        (make_export_csv({}, {"total": "$5"}).encode(), "total:unparsable"),
        (
            make_export_csv({}, columns=SOURCE_NAMES[1:]).encode(),
            "restaurant_id:missing_header",
        ),
        (make_export_csv({"city": "Évian"}).encode("latin-1"), "file:not_utf8"),
    ],
    ids=["bad cell", "missing header", "wrong encoding"],
)
def test_one_invalid_file_rejects_entire_load_date(
    spark, loaded, tmp_path, caplog, content, reasons
):
    (tmp_path / "sound.csv").write_text(make_export_csv({}))
    (tmp_path / "faulty.csv").write_bytes(content)
    landing.land_order_files(loaded, read_uploads(spark, str(tmp_path), DAY_1))
    load_results_df = loading.load_files(loaded)
    assert collect_rows(load_results_df, "status", "bad_rows", "reasons") == [
        ("rejected", 1, reasons)
    ]
    assert get_staged_order_ids(loaded) == ["old 1", "old 2"]
    assert reasons in caplog.text


def test_loading_date_without_landed_files_raises(spark, loaded):
    landing.land_order_files(
        loaded, create_uploads_df(spark, make_upload_row(1, make_export_csv({})))
    )
    with pytest.raises(FileNotFoundError, match="2026-07-02"):
        loading.load_files(loaded, [DAY_2])


def test_overwriting_partition_with_no_rows_clears_it(spark, loaded):
    loading.replace_load_dates(
        loaded, create_staged_df(spark, {"load_date": DAY_2}), [DAY_1]
    )
    assert get_staged_order_ids(loaded) == ["old 2"]


def test_backfill_resumes_after_interruption_between_write_and_publish(spark, lake):
    raw_df = create_raw_df(
        spark, {}, {"load_date": DAY_2, "rating": "11"}, {"load_date": DAY_3}
    )
    assert loading.backfill(lake, raw_df, dates_per_step=1, stop_after=2) == [
        DAY_1,
        DAY_2,
    ]
    with stopped_before_publishing():
        loading.backfill(lake, raw_df)
    assert collect_values(lake.staged_orders(), "load_date") == [DAY_1]

    reopened_lake = Lake(spark, lake.root)
    assert loading.backfill(reopened_lake, raw_df) == [DAY_3]
    assert loading.backfill(reopened_lake, raw_df) == []
    assert collect_values(reopened_lake.staged_orders(), "load_date") == [DAY_1, DAY_3]
    statuses = collect_rows(loading.read_load_log(reopened_lake), "load_date", "status")
    assert statuses == [(DAY_1, "loaded"), (DAY_2, "rejected"), (DAY_3, "loaded")]


def test_reloading_corrected_date_clears_its_quarantined_rows(spark, loaded):
    raw_df = create_raw_df(
        spark, {}, {"order_id": "O2", "total": "?"}, {"load_date": DAY_2, "total": "?"}
    )
    for _ in range(2):
        loading.load_with_quarantine(loaded, raw_df)
        assert get_staged_order_ids(loaded) == ["O1"]
        assert collect_values(loaded.staging.read("quarantine"), "total") == ["?", "?"]

    loading.load_with_quarantine(loaded, create_raw_df(spark, {}, {"order_id": "O2"}))
    assert get_staged_order_ids(loaded) == ["O1", "O2"]
    assert collect_values(loaded.staging.read("quarantine"), "load_date") == [DAY_2]
