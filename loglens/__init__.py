"""loglens: access-log and message-stream analytics on Spark.

The package turns raw web access-log lines into typed request tables and
reports on them (failed, AJAX, GET and POST requests, hits per client,
daily page views, latency and data usage), keeps running and windowed
counts over message streams, prepares operational tables (cleaning,
validation, canonical ids, amounts, timestamps, expiry), and moves data
between files, JDBC databases and catalog tables.

Every job is a DataFrame, SQL or Structured Streaming plan: Python only
builds the logical plan, and the rows stay inside Spark.

Sub-packages:

* ``functions``  -- column expressions (tokenising, URL keys, time parsing,
  text canonicalisation).
* ``operators``  -- DataFrame -> DataFrame transformations (parse, reports,
  quantiles, sampling, layout, table preparation).
* ``sources``    -- readers: parquet tables, text files, JDBC, catalog,
  published snapshots, stream sources.
* ``sinks``      -- writers: text reports, console, XML, JDBC, snapshots.
* ``plans``      -- whole jobs composed from the above, and the table-level
  entry points that read a folder of input tables.
* ``streaming``  -- Structured Streaming jobs over message topics and
  arriving log files.
"""

__version__ = "0.1.0"
