"""Structured Streaming over landed ride files (``rides``): the merged ride
table, hourly departures per station and daily ride totals."""
