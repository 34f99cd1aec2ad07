"""Writers of result tables."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
              time_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> str:
    """Write ``df`` as UTF-8 CSV part files with a header; by default a rerun
    replaces the table at ``path`` (``mode="errorifexists"`` refuses instead).

    Values are written as they are: leading and trailing blanks of text are
    kept (Spark trims them by default), and quotes are doubled, as other CSV
    readers expect. Timestamps carry no zone; by default they
    keep their microseconds.
    """
    w = (df.write.mode(mode).option("header", True).option("encoding", "UTF-8")
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", time_format))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet; by default a rerun replaces the table at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str, fmt: str = "csv", parallel: int = 4) -> dict[str, str]:
    """Write each named result table to ``folder/<name>``.

    The tables are independent, so up to ``parallel`` of them are written as
    concurrent Spark jobs (one driver thread each); the scheduler interleaves
    their tasks. Each table is written with whatever partitioning its final
    stage has.
    """
    write = write_csv if fmt == "csv" else write_parquet
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        return {name: write(df, f"{folder.rstrip('/')}/{name}") for name, df in items}
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        futures = {name: pool.submit(write, df, f"{folder.rstrip('/')}/{name}") for name, df in items}
        return {name: f.result() for name, f in futures.items()}
