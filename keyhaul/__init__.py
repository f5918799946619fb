"""keyhaul: move, load and analyse keyed tables with Spark.

The package is organised by role:

- ``sources``: reading tables (Parquet folders, JDBC) in key ranges, bound
  parameters, SQL over registered tables and repeatable synthetic names.
- ``functions``: column expressions (letter counts, code-point lengths,
  declared-column checks, change-feed normalisation).
- ``operators``: DataFrame -> DataFrame building blocks (change-feed
  resolution, key-range profiling, comparisons, sketches).
- ``sinks``: appends, rewrites, declared tables and text outputs.
- ``plans``: named end-to-end jobs over a folder of tables.
- ``streaming``: Structured Streaming versions of the copy and change jobs.
"""

__version__ = "0.1.0"
