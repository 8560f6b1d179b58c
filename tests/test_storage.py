"""Session storage settings propagate to executor tasks. All credentials are dummy values."""

import pickle
from functools import partial

import pyarrow as pa
import pytest

from orderhouse.plans import landing
from orderhouse.sources.filesystem import hadoop_settings
from orderhouse.sources.storage import Storage
from tests.support import collect_rows, make_upload_row, create_uploads_df


def test_task_connects_with_per_bucket_endpoint_and_credentials(spark):
    session = spark.newSession()
    s3a_settings = {
        "access.key": "shared",
        "secret.key": "hush",
        "endpoint.region": "eu-west-1",
    }
    s3a_settings |= {
        "bucket.raw.access.key": "own",
        "bucket.raw.endpoint": "https://store.invalid",
    }
    for key, value in s3a_settings.items():
        session.conf.set(f"fs.s3a.{key}", value)
    storage = Storage.of("s3a://raw/lake", partial(hadoop_settings, session))

    def connect(_):
        yield pa.record_batch({"files": [pickle.dumps(storage.connect())]})

    (pickled_fs,) = (
        session.range(1).coalesce(1).mapInArrow(connect, "files binary").first()
    )
    assert all(
        value in pickled_fs
        for value in (b"own", b"hush", b"store.invalid", b"eu-west-1")
    )
    assert storage.path("s3a://raw/lake/a b%20?") == "raw/lake/a b%20?"
    assert "hush" not in repr(storage)


def test_azure_blob_storage_uses_account_key():
    settings = {"account.key.shop.blob.core.windows.net": "aHVzaA=="}
    storage = Storage.of(
        "wasbs://raw@shop.blob.core.windows.net/lake", lambda _: settings
    )
    assert storage.connect().type_name == "abfs"
    assert (storage.options["account_name"], storage.options["account_key"]) == (
        "shop",
        "aHVzaA==",
    )
    assert storage.path("wasbs://raw@shop.blob.core.windows.net/lake") == "raw/lake"


@pytest.mark.parametrize(
    ("root", "message"),
    [
        ("ftp://host/lake", "cannot be kept under 'ftp:'"),
        ("wasbs://raw@shop.blob.core.windows.net", "Set fs.azure.account.key.shop"),
        ("s3a://name:hush@raw/lake", "belong in the session's settings"),
        ("lake", "must be a URI"),
    ],
)
def test_invalid_root_is_rejected_before_any_write(spark, monkeypatch, root, message):
    uploads_df = create_uploads_df(spark, make_upload_row(1, "a"))
    monkeypatch.setattr(type(uploads_df), "write", None)
    with pytest.raises(ValueError, match=message) as exc_info:
        landing.land_object_store(spark, root, uploads_df)
    assert "hush" not in str(exc_info.value)


def test_reupload_overwrites_object(spark, tmp_path):
    for text in ("a longer first text", "é"):
        stored_df = landing.land_object_store(
            spark,
            f"file:{tmp_path}/",
            create_uploads_df(spark, make_upload_row(1, text)),
        )
    object_name = "raw/orders/load_date=2026-07-01/orders.csv"
    assert collect_rows(stored_df, "object_name", "size_bytes") == [(object_name, 2)]
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / object_name
    ]
