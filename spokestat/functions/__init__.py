"""Column expressions: calendar parts and labels (``calendar``, ``labels``),
readable durations (``text``), rider labels (``rider``), fares (``fares``)
and rounding and guarded ratios (``numeric``). Nothing here runs Python per row."""
