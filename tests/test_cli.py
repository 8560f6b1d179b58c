"""End-to-end CLI tests, from ingesting a CSV file to querying the data lake."""

from orderhouse.cli import main
from tests.support import DAY_2, make_export_csv, create_raw_df, collect_rows


def run_cli(lake, *args):
    return main([*args, "--lake", lake.root, "--catalog-prefix", lake.catalog_prefix])


def test_runs_pipeline_steps_individually(spark, catalog_lake, tmp_path):
    (tmp_path / "orders.csv").write_text(
        make_export_csv({}, {"order_id": "O2", "total": "1,000"})
    )
    landing_step = f"land {tmp_path}/orders.csv --date 2026-07-01"
    downstream_steps = (
        "create",
        "load 2026-07-01",
        "check",
        "rebuild",
        "merge --relabel",
        "publish",
    )
    for step in (landing_step, *downstream_steps, "refresh", "compact", "unused"):
        assert run_cli(catalog_lake, *step.split()) == 0

    assert (
        main(["query", "kpi_demand", catalog_lake.root, "--output", f"{tmp_path}/kpi"])
        == 0
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/kpi")) == [(2, 1010, 505)]


def test_rejected_load_returns_nonzero_exit_code(catalog_lake, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text(make_export_csv({"distance": "far"}))
    assert main(["validate", str(tmp_path), "--date", "2026-07-01"]) == 0
    assert run_cli(catalog_lake, "run", str(tmp_path), "--date", "2026-07-01") == 1
    assert "distance:unparsable" in capsys.readouterr().out


def test_records_can_be_backfilled_quarantined_or_streamed(
    spark, catalog_lake, tmp_path
):
    feed_path = str(tmp_path / "feed")
    create_raw_df(
        spark, {}, {"load_date": DAY_2}, {"load_date": DAY_2, "total": "?"}
    ).write.parquet(feed_path)
    for args, exit_code, staged_count in (
        (["backfill", feed_path, "--stop-after", "1"], 0, 1),
        (["load-records", feed_path], 1, 1),
        (["load-records", feed_path, "--quarantine"], 0, 2),
        (["stream", "records", feed_path], 0, 4),
    ):
        assert run_cli(catalog_lake, *args) == exit_code
        assert catalog_lake.staged_orders().count() == staged_count


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "kpi_peak_hour                 Name the hour" in capsys.readouterr().out
