"""Run one report from the command line.

    python -m spokestat monthly_summary /data/bikeshare
    python -m spokestat unit_economics_report /data/bikeshare --output /data/out/econ --format parquet

Without ``--output`` the first rows are printed. With it, the report is
written (CSV with a header, or Parquet); an existing folder is only replaced
with ``--replace``.
"""

from __future__ import annotations

import argparse
import inspect

from spokestat import jobs
from spokestat.session import session
from spokestat.sources import sinks


def report_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokestat", description="Run a bike-share report on Spark.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("data_dir", help="folder with legacy_trips, monthly_rides and scenario_grid Parquet tables")
    parser.add_argument("--output", help="write the report here instead of printing it")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    spark = session()
    df = getattr(jobs, args.report)(spark, args.data_dir)
    if args.output:
        write = sinks.write_csv if args.format == "csv" else sinks.write_parquet
        write(df, args.output, mode="overwrite" if args.replace else "errorifexists")
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
