"""Reading and writing: column layouts (``schemas``), strict casts (``typed``),
Parquet table readers (``tables``), raw CSV landing readers (``landing``) and
table writers (``sinks``)."""
