"""Tests for reading and landing CSV exports. Edge-case contents and file names are synthetic."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pytest

from orderhouse import Lake
from orderhouse.operators import exports
from orderhouse.plans import landing
from orderhouse.schema import HEADERS, SOURCE_NAMES
from orderhouse.sources import raw_files, raw_zone
from orderhouse.sources.tables import read_uploads
from tests.awkward import BYTE_ORDER_MARK, FILE_NAMES
from tests.support import (
    DAY_1,
    DAY_2,
    format_csv,
    make_export_csv,
    create_raw_df,
    collect_rows,
    make_upload_row,
    create_uploads_df,
    collect_values,
)


def read(spark, text, *columns):
    return collect_rows(
        exports.read_order_files(create_uploads_df(spark, make_upload_row(1, text))),
        *columns,
    )


def random_cells(rng, alphabet):
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in SOURCE_NAMES]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, line_end, quoting):
    rng = random.Random(0)
    records = [
        random_cells(rng, [*'"",,\n\\ aé😋', "\r\n", BYTE_ORDER_MARK])
        for _ in range(300)
    ]
    text = BYTE_ORDER_MARK + format_csv([HEADERS, *records], line_end, quoting)
    assert read(spark, text, *SOURCE_NAMES) == sorted(map(tuple, records))


def test_columns_resolve_by_name_using_last_duplicate_header(spark):
    text = make_export_csv({"city": "Avon"}, columns=SOURCE_NAMES[::-1])
    header, line = text.splitlines()
    assert read(spark, text, "city", "order_id") == [("Avon", "O1")]
    assert read(spark, f"{header},City,Till\n{line},Brook,4,more", "city") == [
        ("Brook",)
    ]


def test_empty_field_is_empty_string_and_missing_field_is_null(spark):
    text = make_export_csv({"customer_id": ""}) + "\n\nR2,Cove\n"
    assert read(spark, text, "restaurant_id", "customer_id") == [
        ("R1", ""),
        ("R2", None),
    ]


def test_quote_in_unquoted_field_preserves_record_boundaries(spark):
    text = make_export_csv() + 'R1,12" Pies\nR2,Cove\n'
    assert read(spark, text, "restaurant_name") == [('12" Pies',), ("Cove",)]


def test_large_fields_and_wide_records_are_not_truncated(spark):
    review = '"a",\n' * 200_000
    text = make_export_csv({"review": review}).rstrip() + ",x" * 50_000
    assert read(spark, text, "review") == [(review,)]


def test_files_with_missing_headers_are_reported(spark, lake):
    lowercase_header_csv = make_export_csv({}).replace("Subzone", "subzone")
    uploads_df = create_uploads_df(
        spark,
        make_upload_row(1, make_export_csv({})),
        make_upload_row(2, lowercase_header_csv, file_name="bad.csv"),
    )
    assert landing.read_complete_files(lake, uploads_df).count() == 1
    report_df = lake.report("incomplete_files").read("files")
    assert collect_rows(report_df) == [
        ("raw/orders/load_date=2026-07-01/bad.csv", DAY_1, ["Subzone"])
    ]


def test_landing_preserves_bytes_of_latest_upload(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake"))
    partition_dir = tmp_path / "a lake/raw/orders/load_date=2026-07-01"
    text = BYTE_ORDER_MARK + "not,even\r\nan é export"
    landing.land_order_files(
        lake,
        create_uploads_df(
            spark, make_upload_row(1, "a much longer text that came first")
        ),
    )
    for _ in range(2):
        landed_df = landing.land_order_files(
            lake,
            create_uploads_df(
                spark, make_upload_row(3, text), make_upload_row(2, "old")
            ),
        )
        assert collect_rows(landed_df, "upload_id", "size_bytes") == [
            (3, len(text.encode()))
        ]
        assert {p.name: p.read_bytes() for p in partition_dir.iterdir()} == {
            "orders.csv": text.encode()
        }


def test_special_file_names_stay_in_partition_and_are_preserved_in_lineage(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    uploads = (
        make_upload_row(upload_id, make_export_csv({}), file_name=name)
        for upload_id, name in enumerate(FILE_NAMES)
    )
    landing.land_order_files(lake, create_uploads_df(spark, *uploads))

    partition_dir = Path("raw/orders/load_date=2026-07-01")
    stored_paths = [
        path for path in (tmp_path / partition_dir.parent).rglob("*") if path.is_file()
    ]
    assert [path.parent for path in stored_paths] == [tmp_path / partition_dir] * len(
        FILE_NAMES
    )
    expected_paths = sorted(f"{partition_dir}/{name}" for name in FILE_NAMES)
    assert (
        collect_values(landing.read_raw_orders(lake), "source_file_name")
        == expected_paths
    )
    assert (
        collect_values(raw_zone.raw_file_manifest(lake), "file_path") == expected_paths
    )


@pytest.mark.parametrize("piece_bytes", [37, 1000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(
    spark, tmp_path, line_end, piece_bytes
):
    rng = random.Random(0)
    records = [random_cells(rng, '"",\n\n aé😋') for _ in range(60)] * 2
    text = BYTE_ORDER_MARK + format_csv(
        [[], HEADERS, [], *records], line_end
    ).removesuffix(line_end)
    lake = Lake(spark, str(tmp_path / "a 100% lake"))
    landing.land_order_files(
        lake,
        create_uploads_df(spark, make_upload_row(1, text, file_name="big é%41.csv")),
    )

    splits_df = raw_zone.list_landed_exports(lake).read(piece_bytes)
    header_size, *record_sizes = (
        len(format_csv([record], line_end).encode()) for record in [HEADERS, *records]
    )
    max_split_size = max(
        len(split.encode()) for split in collect_values(splits_df, "csv_text")
    )
    assert max_split_size <= len(
        BYTE_ORDER_MARK.encode()
    ) + 2 + header_size + piece_bytes + max(record_sizes)
    assert collect_rows(exports.read_order_files(splits_df), *SOURCE_NAMES) == sorted(
        map(tuple, records)
    )


def test_parsed_records_are_independent_of_split_size(spark, lake):
    rng = random.Random(1)
    fragments = [
        '12" Pies',
        '"two\nlines"',
        '"a""b"',
        '"a"b"',
        '"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
    ]
    texts = [
        rng.choice(["", BYTE_ORDER_MARK, BYTE_ORDER_MARK + "\r\n" * 30])
        + format_csv([["a\nb", *HEADERS]], rng.choice(["\n", "\r\n"]))
        + "".join(rng.choices([*fragments, BYTE_ORDER_MARK], k=rng.randrange(1500)))
        for _ in range(12)
    ]
    uploads_df = create_uploads_df(
        spark,
        *(make_upload_row(n, text, file_name=str(n)) for n, text in enumerate(texts)),
    )
    landing.land_order_files(lake, uploads_df)
    expected = collect_rows(exports.read_order_files(uploads_df))
    assert len(expected) > 500
    for split_bytes in (37, 1000, raw_zone.SPLIT_BYTES):
        splits_df = raw_zone.list_landed_exports(lake).read(split_bytes)
        assert collect_rows(exports.read_order_files(splits_df)) == expected
    split_shapes_df = exports.profile_file_shapes(
        raw_zone.list_landed_exports(lake).read(500), "file_name"
    )
    file_shapes_df = exports.profile_file_shapes(uploads_df, "file_name")
    assert collect_rows(
        exports.aggregate_file_shapes(split_shapes_df, "file_name")
    ) == collect_rows(file_shapes_df)


def test_all_files_in_directory_are_validated_and_landed_with_original_names(
    spark, tmp_path, caplog
):
    lake = Lake(spark, str(tmp_path / "lake"))
    inbox = tmp_path / "inbox"
    (inbox / "a subfolder").mkdir(parents=True)
    landing.land_order_files(
        lake,
        create_uploads_df(
            spark, make_upload_row(1, make_export_csv({}), file_name="emptied.csv")
        ),
    )
    names = [".b.csv", "100%41 + 1.csv", "_c.csv", "注" * 30 + ".csv"]
    text_by_name = {name: make_export_csv({"order_id": name}) for name in names} | {
        "emptied.csv": ""
    }
    for name, text in text_by_name.items():
        (inbox / name).write_text(text)

    uploads_df = read_uploads(spark, str(inbox), DAY_1)
    assert "a subfolder" in caplog.text
    readable_by_name = dict(
        collect_rows(landing.validate_uploads(uploads_df), "file_name", "readable")
    )
    assert readable_by_name == {name: bool(text) for name, text in text_by_name.items()}
    paths = collect_values(landing.land_order_files(lake, uploads_df), "file_path")
    assert {
        Path(path).name: (tmp_path / "lake" / path).read_text() for path in paths
    } == text_by_name
    assert collect_values(landing.read_raw_orders(lake), "order_id") == names


def test_file_name_encoding_is_safe_and_reversible():
    rng = random.Random(0)
    fragments = [
        "%",
        "%2F",
        "25",
        "2E",
        "/",
        ".",
        ":",
        "\0",
        "\n",
        "a",
        "é",
        "_SUCCESS",
        ".crc",
    ]
    for name in (
        "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5000)
    ):
        encoded = raw_files.encode_file_name(name)
        assert raw_files.decode_file_name(encoded) == name
        assert encoded not in ("", ".", "..", "_SUCCESS") and not set(encoded) & set(
            "/:\0\n"
        )


def test_file_size_mb_rounds_half_to_even(spark, lake):
    eighth_mb = 1024 * 1024 // 8
    uploads = (
        make_upload_row(n, "x" * eighth_mb * n, file_name=f"{n}.csv") for n in (0, 1, 3)
    )
    landed_df = landing.land_order_files(lake, create_uploads_df(spark, *uploads))
    assert collect_values(landed_df, "file_size_mb") == [
        0,
        Decimal("0.12"),
        Decimal("0.38"),
    ]


def test_listing_missing_raw_zone_raises(lake):
    with pytest.raises(FileNotFoundError):
        raw_zone.raw_file_manifest(lake)


def test_landed_records_round_trip(spark, lake):
    rng = random.Random(0)
    records = [
        random_cells(rng, [*'""",\n\\ \t#é\0', "NULL", BYTE_ORDER_MARK])
        for _ in range(500)
    ]
    landing.land_raw(
        lake,
        create_raw_df(spark, *(dict(zip(SOURCE_NAMES, record)) for record in records)),
    )
    assert collect_rows(landing.read_landed_records(lake), *SOURCE_NAMES) == sorted(
        map(tuple, records)
    )


def test_relanding_records_overwrites_only_their_date_partitions(spark, lake):
    landing.land_raw(
        lake, create_raw_df(spark, {}, {}, {"order_id": "kept", "load_date": DAY_2})
    )
    landing.land_raw(lake, create_raw_df(spark, {"order_id": "new"}))
    assert collect_values(landing.read_landed_records(lake), "order_id") == [
        "kept",
        "new",
    ]
    assert collect_values(landing.read_landed_records(lake, [DAY_2]), "order_id") == [
        "kept"
    ]

    partition_dirs = collect_values(
        landing.read_landed_records(lake), "source_file_name"
    )
    root = Path(lake.root.removeprefix("file:"))
    assert sorted(path.parent for path in root.rglob("*.csv")) == [
        root / name for name in partition_dirs
    ]
