"""Reader of large CSV files that many tasks read at once, though quoted texts may hold line breaks.

A task that starts within a file can't tell whether its first line begins a row or goes on
with a quoted text. So each block is first followed from both cases, which takes only its
lines with quotes. One row for each block then tells how every block begins. Rows that lie in
several blocks are put together from their parts.
"""

from __future__ import annotations

import csv
import io
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.sources.typed import SchemaError


def ends_within_quotes(line: str, within: bool) -> bool:
    """Whether a quoted text goes on after ``line``, if one does (``within``) or doesn't go on at its start."""
    at = 0
    while True:
        if not within:
            if not line.startswith('"', at):
                at = line.find(',"', at) + 1
                if not at:
                    return False
            at += 1
        while (at := line.find('"', at)) >= 0 and line.startswith('""', at):
            at += 2
        if at < 0:
            return True
        # What follows a closing quote belongs to the field, up to the next comma.
        at = line.find(",", at + 1) + 1
        if not at:
            return False
        within = False


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """The rows of each block in a batch, with the block's file and start in it."""
    file, start = (batch.column(name).to_numpy() for name in ("file", "start"))
    edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows]):
        if a < b:
            yield int(file[a]), int(start[a]), batch.slice(a, b - a)


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block: whether a quoted text is open at its end, for either case at its start, and a file's header."""
    now: dict = {}

    def ended() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([now | {"header": "\n".join(now["header"])}], schema=pa.schema(
            [("file", pa.int64()), ("start", pa.int64()), ("path", pa.string()), ("outside", pa.bool_()), ("within", pa.bool_()), ("closes", pa.bool_()), ("header", pa.string())]))

    for batch in batches:
        for file, start, rows in _blocks(batch):
            if (file, start) != (now.get("file"), now.get("start")):
                if now:
                    yield ended()
                now = {"file": file, "start": start, "path": rows.column("path")[0].as_py(), "outside": False, "within": True, "closes": False, "header": []}
                in_header = start == 0
            lines = rows.column("line")
            if not in_header:
                lines = lines.filter(pc.match_substring(lines, '"'))
            for line in lines.to_pylist():
                same = now["outside"] == now["within"]
                now["outside"] = ends_within_quotes(line, now["outside"])
                now["within"] = now["outside"] if same else ends_within_quotes(line, now["within"])
                now["closes"] |= not now["within"]
                if in_header and (now["header"] or line not in ("", "\r")):
                    now["header"].append(line)
                    in_header = now["outside"]
    if now:
        yield ended()


@dataclass
class _File:
    """What the tasks must know of a file: its layout's number, and the blocks with quotes, each with the block in which a row began that is open at its end."""

    layout: int
    starts: list[int] = field(default_factory=list)
    open_rows: list[int | None] = field(default_factory=list)

    def open_at(self, start: int) -> int | None:
        """The block in which the row began that is open where the block at ``start`` begins."""
        at = bisect_left(self.starts, start)
        return self.open_rows[at - 1] if at else None


def _rows(files: dict[int, _File], torn: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work on lines: the rows that lie within one block, or if ``torn`` the parts of the others."""

    def part(file: int, began: int, start: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"row": ["\n".join(lines)], "layout": pa.array([files[file].layout], pa.int32()), "file": [file], "began": [began], "start": [start]})

    def whole(file: int, rows: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows, pa.array(np.full(len(rows), files[file].layout, np.int32))], ["row", "layout"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, began, held, header = None, None, [], False
        for batch in batches:
            for file, start, own in _blocks(batch):
                if (file, start) != block:
                    if held and torn:
                        yield part(block[0], block[1] if began is None else began, block[1], held)
                    block, began, held, header = (file, start), files[file].open_at(start), [], start == 0
                    within = began is not None
                lines = own.column("line")
                quoted = pc.match_substring(lines, '"')
                if not (within or header or quoted.true_count):
                    if not torn:
                        yield whole(file, lines)
                    continue
                texts, found = lines.to_pylist(), []
                for text, has_quotes in zip(texts, quoted.to_pylist()):
                    held.append(text)
                    if has_quotes:
                        within = ends_within_quotes(text, within)
                    if within:
                        continue
                    if began is not None:
                        if torn:
                            yield part(file, began, start, held)
                        began = None
                    elif header:
                        header = held in ([""], ["\r"])
                    else:
                        found.append(held[0] if len(held) == 1 else "\n".join(held))
                    held = []
                if found and not torn:
                    yield whole(file, pa.array(found, pa.string()))
        if held and torn:
            yield part(block[0], block[1] if began is None else began, block[1], held)

    return rows


def read_split_csv(reader, paths: str | list[str], columns: Sequence[str]) -> DataFrame:
    """Text ``columns`` of CSV files with headers, whose blocks are read by as many tasks.

    ``reader`` is ``spark.read``. The columns of each file are found by its own header,
    whatever their order; one that a file lacks raises :class:`SchemaError`. Empty fields are
    NULL and blank lines are left out; all other text keeps its quotes, blanks and line breaks.
    Rows may end in a line feed, or in a carriage return and a line feed.
    """
    path = F.col("_metadata.file_path")
    lines = reader.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"), F.xxhash64(path).alias("file"), F.col("_metadata.file_block_start").alias("start"), path.alias("path"))
    followed = lines.where(F.contains("line", F.lit('"')) | (F.col("start") == 0)).mapInArrow(
        _follow, "file long, start long, path string, outside boolean, within boolean, closes boolean, header string")

    files: dict[int, _File] = {}
    layouts: list[tuple[tuple[int, ...], bool]] = []
    width, began = 1, None
    for block in sorted(followed.collect(), key=lambda b: (b.file, b.start)):  # one row for each block
        if block.start == 0:
            names = next(csv.reader(io.StringIO(block.header.removesuffix("\r"), newline="")), [])
            names = [name.removeprefix("\ufeff") for name in names]
            if missing := [c for c in columns if c not in names]:
                raise SchemaError(f"missing required columns: {', '.join(missing)} in {block.path}")
            layout = tuple(names.index(c) for c in columns), block.header.endswith("\r")
            if layout not in layouts:
                layouts.append(layout)
            width, began, files[block.file] = max(width, len(names)), None, _File(layouts.index(layout))
        if began is None or block.closes:
            first = block.start
        else:
            first = began
        began = first if (block.outside if began is None else block.within) else None
        files[block.file].starts.append(block.start)
        files[block.file].open_rows.append(began)

    given = lines.select("line", "file", "start")
    rows = given.mapInArrow(_rows(files, torn=False), "row string, layout int")
    if any(x is not None for f in files.values() for x in f.open_rows):
        parts = given.mapInArrow(_rows(files, torn=True), "row string, layout int, file long, began long, start long")
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "row"))), lambda p: p["row"]), "\n")
        rows = rows.unionByName(parts.groupBy("file", "began", "layout").agg(joined.alias("row")).select("row", "layout"))
    if long_ends := [i for i, (_, long) in enumerate(layouts) if long]:
        cut = F.regexp_replace("row", "\r\\z", "")
        rows = rows.withColumn("row", F.when(F.col("layout").isin(long_ends), cut).otherwise(F.col("row")))
    schema = ", ".join(f"field_{i} string" for i in range(width))
    fields = F.from_csv("row", schema, {"escape": '"', "lineSep": "\n", "multiLine": "true"})
    parsed = rows.where(F.col("row") != "").select("layout", fields.alias("fields"))

    def column(at: int):
        found = F.lit(None).cast("string")
        for i, (places, _) in enumerate(layouts):
            value = F.col("fields")[f"field_{places[at]}"]
            found = value if len(layouts) == 1 else F.when(F.col("layout") == i, value).otherwise(found)
        return found

    return parsed.select(*(column(at).alias(name) for at, name in enumerate(columns)))
