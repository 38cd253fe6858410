"""emberlake: DataFrame operators and jobs for a server-fleet repair and analytics estate.

The package is a library of plain functions that take and return Spark DataFrames:

* ``sources``    readers, file listings, archives, landed API pages and sinks
* ``functions``  column-level helpers (hashing, text, dates, JSON)
* ``operators``  relational, window, warehouse, encoding, time-series, text and model operators
* ``streaming``  Structured Streaming ingest and stateful aggregations
* ``plans``      the named jobs that bind operators to the estate's tables

Every job takes a SparkSession and the folder that holds the tables, and returns a
DataFrame; nothing is collected to the driver beyond schemas, one-row statistics and
small parameter tables.
"""

__version__ = "0.1.0"
