"""weft: table and stream analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- readers for landed tables, text, delimited, JSON, whole files, JDBC.
* ``sinks``     -- writers: text, CSV, JSON, Parquet, partitioned layouts, JDBC, record files.
* ``functions`` -- column expressions (log parsing, IP encoding, string hashing, tokenising).
* ``operators`` -- reusable DataFrame operators (joins, aggregates, ordering, routing,
  wide-column cells, follower feeds, document search, feature engineering).
* ``streaming`` -- Structured Streaming helpers: replaying tables as landed files,
  per-batch work, exactly-once sinks, watermarks and custom state.
* ``plans``     -- end-to-end jobs over the project tables, one function per report.
"""

__version__ = "0.1.0"
