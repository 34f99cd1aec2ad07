"""Readable text of trip durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_text(seconds) -> Column:
    """Render a duration in seconds as Russian text.

    The value is truncated toward zero to whole seconds; under a minute it is
    ``S сек``, under an hour ``M мин S сек``, otherwise ``H ч M мин``.
    A NULL duration has no text.
    Examples: 59.9 -> ``59 сек``, 3600 -> ``1 ч 0 мин``, 90061 -> ``25 ч 1 мин``.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    s = F.when(c.isNull(), F.lit(None)).otherwise(
        F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))
    ).cast("long")
    return F.when(s.isNotNull(), (
        F.when(s < 60, F.format_string("%d сек", s))
        .when(s < 3600, F.format_string("%d мин %d сек", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60))))
        .otherwise(F.format_string("%d ч %d мин", F.floor(s / 3600).cast("long"),
                                   F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long")))
    ))
