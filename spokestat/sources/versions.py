"""Tables that stay in one place while new versions replace old ones at once.

A place holds its versions side by side, ``<place>/versions/<name>``, and a log of
empty files, ``<place>/log/<number>-<name>``, whose last one names the current version.
A version becomes current when its log file appears, which is a single step on any
file system. So readers see the old version or the new one, never a mix, and a reader
of the old version can finish, because no version is deleted here. A run that fails
leaves the current version as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _log(spark: SparkSession, place: str) -> list[str]:
    fs, path = _file_system(spark, f"{place}/log")
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def current_version(spark: SparkSession, place: str) -> str | None:
    """Folder of the version that readers should use now; None before the first one."""
    log = _log(spark, place)
    return f"{place}/versions/{log[-1].split('-', 1)[1]}" if log else None


def replace_version(spark: SparkSession, place: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder, then make it the current version; returns the folder.

    Of two runs that end at the same time, one comes later in the log and counts.
    """
    name = uuid.uuid4().hex
    folder = f"{place}/versions/{name}"
    write(folder)
    log = _log(spark, place)
    number = int(log[-1].split("-", 1)[0]) + 1 if log else 0
    fs, path = _file_system(spark, f"{place}/log/{number:012d}-{name}")
    fs.create(path, False).close()
    return folder
