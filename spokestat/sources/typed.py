"""Schema checks and strict casts for incoming tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType


class SchemaError(ValueError):
    """A required column is missing from an input table."""


def strict_cast(col: Column, name: str, target, source=None) -> Column:
    """Cast ``col`` to ``target``; a non-NULL value that does not convert fails
    the job whatever the session's ANSI setting.

    Text holding a whole number written as a float (``"1985.0"``, as CSV
    writers emit for integer columns with gaps) is accepted for integer
    targets; a real fraction still fails.
    """
    cast = col.try_cast(target)
    if isinstance(target, IntegralType) and isinstance(source, StringType):
        as_double = col.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double.cast(target))
        cast = F.coalesce(cast, whole)
    return F.when(col.isNotNull() & cast.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast column {name} to {target.simpleString()}: "),
                                         col.cast("string")))).otherwise(cast).cast(target).alias(name)


def conform(df: DataFrame, schema: StructType, keep_extra: bool = False) -> DataFrame:
    """Select the columns of ``schema`` in order, cast to their types.

    A missing column raises :class:`SchemaError` before any data is read.
    Columns already of the right type pass through untouched, so a well-typed
    Parquet table costs nothing beyond the scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(strict_cast(F.col(f.name), f.name, f.dataType, present[f.name]))
    if keep_extra:
        wanted = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in wanted]
    return df.select(*cols)
