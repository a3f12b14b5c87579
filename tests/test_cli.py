"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from reelflow.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    assert {"film_revenues", "gated_hourly_refresh", "quality_scorecard", "late_changes"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "film_revenues" in capsys.readouterr().out


def test_run_a_job_and_write_its_result(spark, sf_small, tmp_path, capsys):
    out = str(tmp_path / "cinema_revenues")
    assert main(["cinema_revenues", sf_small, "--show", "3", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "total_revenue" in capsys.readouterr().out


def test_scale_settings_keep_partitions_near_the_target():
    from reelflow.session import scale_settings
    tb = 1024 ** 4
    big = scale_settings(100 * tb, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tb // (256 * 1024 ** 2)
    small = scale_settings(1024 ** 3, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128


def test_stream_runner_captures_then_keeps_monthly_revenue(spark, tmp_path):
    from reelflow.streaming.__main__ import main as stream_main
    from tests.fixtures import AT, log_record, table
    feed, run = str(tmp_path / "feed"), str(tmp_path / "run")
    table(spark, "ticket_orders_log", [log_record(1, "insert", 1, AT), log_record(2, "insert", 2, AT),
                                       log_record(2, "delete", 3, AT)]).write.parquet(feed)
    assert stream_main(["capture", "--feed", feed, "--log", f"{run}/log", "--checkpoint", f"{run}/ckpt"]) == 0
    assert stream_main(["monthly", "--log", f"{run}/log", "--state", f"{run}/state",
                        "--monthly", f"{run}/monthly", "--checkpoint", f"{run}/ckpt"]) == 0
    from reelflow.sources.store import VersionedTable
    from reelflow.streaming.upsert import read_monthly
    rows = read_monthly(VersionedTable(spark, f"{run}/monthly")).collect()
    assert [(r.total_tickets_sold, str(r.total_revenue)) for r in rows] == [(2, "20.00")]
