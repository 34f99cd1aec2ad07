"""Cleaning of monthly ride lines and selection of legacy trips.

The ride cleaning is a chain of narrow transformations (filter, parse,
project): it runs in the scan's own stage with no shuffle, so it scales with
the number of input files and never moves rows between executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions import labels, rider
from spokestat.functions.calendar import micros_between

# Wall-clock text of the ride files; files of 2025 add milliseconds.
RIDE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"

# Shortest and longest plausible ride, in seconds, both inclusive.
MIN_RIDE_SECONDS = 180
MAX_RIDE_SECONDS = 86_400

MERGED_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual", "ride_length_seconds", "year",
]


def drop_incomplete_rides(rides: DataFrame) -> DataFrame:
    """Drop rides with no start or no end time."""
    return rides.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())


def parse_ride_time(col: str, fmt: str = RIDE_TIME_FORMAT) -> Column:
    """Ride time text as a wall-clock timestamp; text that does not parse fails the job."""
    raw = F.col(col)
    failure = F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit(f"unparseable {col}: "), raw)))
    return F.coalesce(F.to_timestamp_ntz(raw, F.lit(fmt)), failure.cast("timestamp_ntz"))


def parse_ride_times(rides: DataFrame, cols: tuple[str, ...] = ("started_at", "ended_at")) -> DataFrame:
    return rides.withColumns({c: parse_ride_time(c) for c in cols})


def ride_length_micros(start: str = "started_at", end: str = "ended_at") -> Column:
    return micros_between(start, end)


def with_ride_length(rides: DataFrame) -> DataFrame:
    """Add ``ride_length_seconds``: end minus start, signed, fractions kept."""
    return rides.withColumn("ride_length_seconds", ride_length_micros() / F.lit(1_000_000.0))


def plausible_length(micros: Column, lo: int = MIN_RIDE_SECONDS, hi: int = MAX_RIDE_SECONDS) -> Column:
    """Length within [lo, hi] seconds, compared exactly in microseconds.

    Written as ``|length - midpoint| <= half-width`` so the length (and the
    two time parses under it, once the filter is pushed into the scan) is
    evaluated once per row instead of twice as ``between`` would.
    """
    lo_us, hi_us = lo * 1_000_000, hi * 1_000_000
    return F.abs(micros * 2 - F.lit(lo_us + hi_us)) <= F.lit(hi_us - lo_us)


def filter_ride_length(rides: DataFrame, lo: int = MIN_RIDE_SECONDS, hi: int = MAX_RIDE_SECONDS) -> DataFrame:
    """Keep rides whose length lies in [lo, hi] seconds, both ends inclusive."""
    return rides.where(plausible_length(ride_length_micros(), lo, hi))


def fill_missing_stations(rides: DataFrame, label: str = labels.OFF_STATION) -> DataFrame:
    """A missing start or end station name becomes the off-station label.

    Only NULL is replaced: empty or blank names are kept as they are.
    """
    return rides.withColumns({
        c: F.coalesce(F.col(c), F.lit(label)) for c in ("start_station_name", "end_station_name")
    })


def folder_year(source: Column) -> Column:
    """The year folder at the start of a landing path ``YYYY/...``."""
    return F.substring(source, 1, 4)


def tag_source_year(rides: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``year``, the folder the ride file landed in (not the start year)."""
    return rides.withColumn("year", folder_year(F.col(source_col)))


def clean_rides(rides: DataFrame, fill_stations: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Clean monthly ride lines into merged rides.

    Drop rides without both times, parse the times, measure the ride, keep
    plausible lengths (180 s to one day, inclusive) and tag the folder year.
    Repeated lines stay, and station names stay as stored unless
    ``fill_stations`` asks for the off-station label. Columns named in ``keep``
    pass through.
    """
    out = drop_incomplete_rides(rides)
    out = parse_ride_times(out)
    out = filter_ride_length(out)
    out = with_ride_length(out)
    out = tag_source_year(out)
    if fill_stations:
        out = fill_missing_stations(out)
    return out.select(*MERGED_COLUMNS, *keep)


def subscriber_trips_by_era(trips: DataFrame) -> DataFrame:
    """Subscriber trips of 2013-2019 with their fee era (2013-2015 or 2016-2019)."""
    year = F.year("starttime")
    return (trips.where(rider.is_subscriber("usertype") & year.between(2013, 2019))
            .select("trip_id", "bikeid", "starttime",
                    F.when(year <= 2015, F.lit("2013-2015")).otherwise(F.lit("2016-2019")).alias("era")))
