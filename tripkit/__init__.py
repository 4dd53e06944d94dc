"""tripkit: batch and streaming analytics for taxi and for-hire trip records on Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``sources`` and ``sinks`` read and write trip files, tables and databases;
* ``functions`` holds column expressions (time parts, id parsing, batch months, exact money sums);
* ``operators`` holds reusable DataFrame transformations (cleaning, zone enrichment, top-k, dedupe);
* ``plans`` holds the reports, quality checks, table layouts and batch jobs built from them;
* ``ml`` trains, evaluates, explains and tunes the tip model with MLlib;
* ``streaming`` runs the ingestion and aggregation jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
