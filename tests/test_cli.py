from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.rows import make_day_file, make_purchase, make_record, write_tables
from tillbook import cli
from tillbook.params import today
from tillbook.sources.purchase_store import PurchaseStore


def test_job_applies_options_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        purchases=[make_purchase(product=n, price=n) for n in (1, 2, 3)],
    )
    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "top_products_by_month",
            "--data",
            data_dir,
            "--top",
            "2",
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("revenue_rank", "product_id"),
        [(1, 3), (2, 2)],
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("abc_xyz --scale fortnight", "scale must be one of day, week"),
        ("load_yesterday --run-date today", "run date must be a real date"),
        ("top_products_by_month --top 0", "at least one product"),
        ("entry_product_value --window-days 0", "at least one day"),
        ("project_cohort_ltv --months 0", "at least one month"),
        ("recency_chain_value --months 0", "at least one month"),
        ("recommend_products --reach 0", "at least one place"),
        ("compact_purchase_table --file-mib 0", "must be positive"),
        ("expired_folders", "is not a store"),
    ],
)
def test_invalid_option_exits_with_error_message(
    spark, empty_dir, capsys, command, message
):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*command.split(), "--data", empty_dir])
    assert message in capsys.readouterr().err


def test_load_yesterday_defaults_run_date_to_today(spark, tmp_path, store_dir):
    days = [str(today() - timedelta(days_ago)) for days_ago in range(3)] + [
        "2024-04-01"
    ]
    day_files = [
        make_day_file(i, day, [make_record(day, client_id=str(i))])
        for i, day in enumerate(days)
    ]
    data_dir = write_tables(tmp_path / "data", day_files=day_files, purchases=[])
    cli.main(["load_yesterday", "--data", data_dir, "--store", store_dir])
    assert_rows_equal(
        PurchaseStore(spark, store_dir).purchases().select("client_id"), [(1,)]
    )


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
