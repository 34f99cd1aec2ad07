"""End-to-end jobs that write their tables: the legacy load with quarantine
and the merged ride table (``ingest``), the seasonality report
(``seasonality``), the unit economics report (``unit_economics``) and the
second economics model (``economics_v2``)."""
