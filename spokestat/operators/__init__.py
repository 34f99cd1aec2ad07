"""DataFrame -> DataFrame operators: ride cleaning (``cleaning``), legacy demand
(``demand``), fleet segmentation (``fleet``), per-bike economics
(``economics``), fleet insights (``insights``), 2023-2025 ride summaries
(``modern``), data-quality audits (``audits``), sketches (``sketches``) and
exact percentiles (``percentiles``). ``operators/sql`` holds a DuckDB
reference statement for each exact report, used by the tests."""
