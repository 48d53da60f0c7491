"""handin: a Spark library for running a prediction-file submission service.

Teams upload CSV prediction files to contests. Every upload is logged, and the
raw CSV records of every file are kept. This library turns that log into
validated, tagged and published submissions with receipts, and reports on the
log and the files, using DataFrame operations that Spark can plan, partition
and shuffle at cluster scale.

Subpackages:

* ``sources``   - readers for the log tables and for CSV submission files.
* ``functions`` - column expressions: the CSV dialect, value checks, canonical
  value text, row hashes and UTC calendar helpers.
* ``operators`` - reusable DataFrame steps: deduplication, skew-safe joins,
  file checks, validation, tagging, publishing and receipts.
* ``plans``     - whole jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - the Structured Streaming jobs over the same tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
