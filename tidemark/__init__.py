"""tidemark: batch-versioned loading, file copies and load-benchmark reporting on Spark.

The package is a set of DataFrame-to-DataFrame operators with writes kept at
the edges:

* ``sources``   read CSV, JSON and Parquet under declared or shorthand schemas,
                and parse landed file contents by layout;
* ``functions`` column expressions (row digests, date checks, spec grammar);
* ``operators`` column mapping, constraint checks, the slowly-changing
                dimension (type 2) merge, the batch ledger and metric reports;
* ``sinks``     file writers and staged appends;
* ``plans``     whole jobs that read the input tables and return results;
* ``streaming`` the same jobs driven by file or message arrival.
"""

__version__ = "0.1.0"
