"""clinicore: cleaning, warehousing and reporting of clinic operations data on Apache Spark.

Subpackages:

- ``functions``: column expressions (missing tokens, strict parsers, text rules)
- ``operators``: reusable DataFrame operators (cleaning, statistics, joins, profiles)
- ``sources``: raw extract readers and the warehouse table store
- ``plans``: table specs, clean tables, the analysis view, reports and jobs
- ``streaming``: Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
