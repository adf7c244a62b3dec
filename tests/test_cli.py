import datetime as dt
import json

import pytest

from closingbell.cli import main
from closingbell.sources.tables import RAW_PRICES
from tests.datasets import write_recent_copy
from tests.support import price, write_table


@pytest.fixture
def run(spark, capsys):
    def invoke(*args):
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return invoke


def test_warehouse_commands_end_to_end(run, small, tmp_path):
    landing_dir = write_recent_copy(
        small, tmp_path, dt.date(2025, 3, 17), dt.date(2025, 3, 25)
    )
    root = tmp_path / "warehouse"
    assert run("catch-up", root, landing_dir) == {"days": ["2025-03-24"]}

    (largest_stock,) = run("stocks", root, "--market", "KOSPI", "--limit", 1)
    assert run("stock", root, largest_stock["stock_code"]) == largest_stock
    assert main(["stock", str(root), "999999"]) == 1
    assert [
        bar["trade_date"]
        for bar in run("prices", root, "004213", "--end", "2025-03-18")
    ] == [
        "2025-03-18",
        "2025-03-17",
    ]
    assert run("summary", root)[0]["updated_at"] == "2025-03-24 18:00:00"
    assert {
        check_result["status"] for check_result in run("logs", root, "--status", "PASS")
    } == {"PASS"}

    url = "jdbc:derby:memory:prepared;create=true"
    prepare_result = run("prepare-database", root, url)
    assert len(prepare_result["created"]) == 6 and prepare_result["delivered"] > 7
    assert run("prepare-database", root, url) == {"created": [], "delivered": 0}
    assert run("withdraw", root, "2025-03-24", "--url", url)["bars"]["removed"] > 0
    assert run("summary", root)[0]["trade_date"] < "2025-03-24"

    compaction_stats = run("compact", root)
    assert (
        compaction_stats["after"] < compaction_stats["before"]
        and compaction_stats["unused_folders"]
    )
    assert (
        len(
            run(
                "publish",
                root,
                "jdbc:derby:memory:served;create=true",
                "--since",
                "2025-03-20",
            )["published"]
        )
        == 3
    )
    assert run("expire", root, "raw_listings", "2025-01-01")["deleted"] > 0
    run("export", root, "raw_prices", "csv", tmp_path / "dump")
    assert run("restore", tmp_path / "copy", "raw_prices", tmp_path / "dump") == {
        "loaded": compaction_stats["after"],
        "set_aside": 0,
    }
    run("reload", tmp_path / "copy", landing_dir)
    assert run("prices", tmp_path / "copy", "004213") == run("prices", root, "004213")


def test_streamed_prices_round_trip_through_jdbc(run, tmp_path):
    input_dir, root, restored_root = (
        tmp_path / name for name in ("inbox", "warehouse", "copy")
    )
    for day_number, close in enumerate([100, 110], 1):
        write_table(
            input_dir / "raw_prices.parquet" / f"{day_number}.parquet",
            RAW_PRICES,
            [price("01", day_number, close, id=day_number)],
        )
        run("stream", root, input_dir, "fact")
    assert [bar["change_rate"] for bar in run("prices", root, "01")] == [0.1, None]

    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    for table in ("raw_prices", "fact_daily_price"):
        run("export", root, table, "jdbc", url, "--name", f"old_{table}")
        assert run("restore", restored_root, table, url, "--name", f"old_{table}") == {
            "loaded": 2
        }
    assert run("prices", restored_root, "01") == run("prices", root, "01")


def test_quality_gate_failure_reports_check_names(spark, empty, tmp_path, capsys):
    assert main(["end-of-day", str(tmp_path), empty, "--gate"]) == 1
    assert "Quality check failed: raw_listings_row_count" in capsys.readouterr().err


def test_export_fails_for_missing_warehouse(spark, tmp_path, capsys):
    assert (
        main(
            [
                "export",
                str(tmp_path / "typo"),
                "dim_stock",
                "json",
                str(tmp_path / "export"),
            ]
        )
        == 1
    )
    assert (
        "no table dim_stock" in capsys.readouterr().err
        and not (tmp_path / "export").exists()
    )


def test_prices_command_fails_for_missing_warehouse(spark, tmp_path, capsys):
    assert main(["prices", str(tmp_path / "mistyped"), "004213"]) != 0
    assert "There is no table fact_daily_price" in capsys.readouterr().err


def test_out_of_range_limit_is_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["stocks", str(tmp_path), "--limit", "501"])


def test_builtin_queries_can_be_listed_and_run(spark, run, small, tmp_path):
    assert "max_drawdown" in run("queries")
    run("query", "max_drawdown", small, tmp_path / "result")
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()
