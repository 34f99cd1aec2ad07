"""Readers of raw CSV files as they land: monthly ride files and the legacy extract.

Monthly files sit in one folder per year (``<root>/2024/202401-tripdata.csv``).
Their headers drift over the years: columns get reordered or added, and row ends
differ. All files are read in one distributed scan whose tasks take each file's
header from the file itself and put its columns in order, so nothing about a file
has to be known beforehand. The same holds for files that a stream takes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokestat.sources import schemas
from spokestat.sources.split_csv import read_split_csv
from spokestat.sources.typed import SchemaError, conform

# Field texts read as missing: the default missing-value strings of pandas'
# CSV reader, which the original ingestion of these files relied on.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


#: Columns that a file may have at most.
MOST_COLUMNS = 40
_RAW = StructType([StructField(f"field_{i}", StringType()) for i in range(MOST_COLUMNS + 1)])


def _without_row_end(fields: list[pa.Array]) -> list[pa.Array]:
    """The fields without the carriage return that row ends of two characters leave on each row's last one."""
    out, last = [], pa.scalar(True)
    for field in reversed(fields):
        if field.null_count < len(field):
            cut = pc.and_(last, pc.fill_null(pc.ends_with(field, "\r"), False))
            last = pc.and_(last, pc.is_null(field))
            field = pc.if_else(cut, pc.utf8_slice_codeunits(field, 0, -1), field)
        out.append(field)
    return out[::-1]


_MISSING = pa.array(MISSING_TOKENS)


def _without_missing(field: pa.Array) -> pa.Array:
    """The field with null for each text that means a missing value."""
    missing = pc.is_in(field, value_set=_MISSING)
    return pc.replace_with_mask(field, missing, pa.scalar(None, field.type)) if missing.true_count else field


def _columns_by_name(columns: Sequence[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work on raw rows: take the header of each file and give its columns by name.

    The rows of a file follow one another within one task, with the header first.
    """

    def header(fields: list[pa.Array], path: str) -> tuple[dict[str, int], bool]:
        names = [f[0].as_py() for f in fields]
        if names[-1] is not None:
            raise SchemaError(f"over {MOST_COLUMNS} columns: {path}")
        while names and names[-1] is None:
            names.pop()
        long_ends = bool(names) and names[-1].endswith("\r")
        places: dict[str, int] = {}
        for i, name in enumerate(names):
            places.setdefault((name or "").removesuffix("\r").removeprefix("\ufeff"), i)
        return places, long_ends

    def by_name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, places, long_ends = None, {}, False
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(batch.num_columns - 1)), 0
            for end, own in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                fields = [c.slice(start, end - start) for c in batch.columns[:-1]]
                if own != path:
                    path, (places, long_ends) = own, header(fields, own)
                    fields = [f.slice(1) for f in fields]
                start = end
                if long_ends:  # a blank line is then a lone carriage return
                    filled = pc.fill_null(pc.not_equal(fields[0], "\r"), True)
                    fields = _without_row_end([f.filter(filled) for f in fields])
                rows = len(fields[0])
                found = [_without_missing(fields[places[c]]) if c in places else pa.nulls(rows, pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*found, pa.array([path] * rows, pa.string())], [*columns, "source_path"])

    return by_name


def read_csv_by_name(reader, paths: str | list[str], columns: Sequence[str]) -> DataFrame:
    """Text ``columns`` of CSV files with headers, and each row's ``source_path``.

    ``reader`` is ``spark.read`` or ``spark.readStream``. The columns of each file are
    found by its own header, whatever their order; one that a file lacks is NULL. Texts
    that mean a missing value become NULL, blank lines are left out, and all other text
    keeps its quotes, blanks and line breaks. One exception: where rows end in a carriage return and a line feed, a quoted last field
    loses a carriage return of its own at its end.
    """
    # With a line feed as row end, carriage returns within texts stay as they are.
    raw = (reader.schema(_RAW).option("lineSep", "\n").option("escape", '"').option("multiLine", True).csv(paths)
           .select("*", F.col("_metadata.file_path").alias("source_path")))
    out = StructType([StructField(c, StringType()) for c in [*columns, "source_path"]])
    return raw.mapInArrow(_columns_by_name(list(columns)), out)


def landing_path(path: str) -> Column:
    """The year folder (``2024`` or ``year=2024``) and name at the end of a ride file's path, as ``2024/<name>``."""
    return F.regexp_extract(F.substring_index(path, "/", -2), r"([^/=]+/[^/]+)$", 1)


def year_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the year folders under ``root``, as they land or as the merged table has them (``year=2024``)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(f.getPath().getName() for f in found if f.isDirectory() and re.fullmatch(r"(year=)?\d{4}", f.getPath().getName()))


def read_monthly_files(spark: SparkSession, root: str, years: Iterable[str], extra: Sequence[str] = ()) -> DataFrame:
    """Every monthly ride file in the given year folders, as monthly ride lines.

    ``source_file`` is the landing path relative to ``root``: ``YYYY/<file>``.
    Further columns of the files are read as text if ``extra`` names them.
    """
    folders = [f"{root.rstrip('/')}/{y}" for y in years]
    if not folders:
        raise FileNotFoundError(f"no year folders with monthly ride files under {root}")
    return ride_lines(spark.read.option("pathGlobFilter", "*.csv"), folders, extra)


def ride_lines(reader, paths: str | list[str], extra: Sequence[str] = (), keep_path: bool = False) -> DataFrame:
    """Monthly ride lines from CSV files, read at once (``spark.read``) or as they land (``spark.readStream``).

    ``keep_path`` adds each line's full ``source_path``.
    """
    fields = schemas.MONTHLY_RIDES.fields
    raw = read_csv_by_name(reader, paths, [*[f.name for f in fields], *extra])
    raw = raw.withColumn("source_file", landing_path("source_path")).drop(*[] if keep_path else ["source_path"])
    return conform(raw, StructType(fields + [schemas.SOURCE_FILE]), keep_extra=True)


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The legacy extract as a CSV with a header, cast to its twelve typed columns. Many tasks read it, though it is one file."""
    names = schemas.LEGACY_TRIPS.fieldNames()
    raw = read_split_csv(spark.read, path, names)
    raw = raw.select(*(F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) for c in names))
    return conform(raw.withColumns({c: F.regexp_replace(c, "T", " ") for c in ("starttime", "stoptime")}), schemas.LEGACY_TRIPS)
