"""The command-line runner prints a report or writes it."""

import os

from spokestat.__main__ import main, report_names


def test_lists_reports():
    names = report_names()
    assert "monthly_summary" in names and "stream_daily_rides" in names


def test_writes_a_report(spark, sf001, scratch):
    out = os.path.join(scratch, "gender")
    main(["gender_split", sf001, "--output", out, "--format", "parquet"])
    assert spark.read.parquet(out).count() == 1


def test_prints_a_report(spark, sf001, capsys):
    main(["season_peak_ratio", sf001, "--rows", "1"])
    assert "peak_ratio" in capsys.readouterr().out
