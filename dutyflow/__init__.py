"""dutyflow: Spark jobs for customs import declarations and the logs of the jobs that analyse them.

The package is organised by what a piece of code works on:

* ``functions``  - Column -> Column helpers (missing tokens, value ordering, log text, formatting).
* ``sources``    - readers and writers: the parquet tables, raw CSV file bodies, run-log folders.
* ``operators``  - DataFrame -> DataFrame building blocks (filters, ordinals, batches, aggregates,
                   sorts, top-k, unions, per-run step durations).
* ``plans``      - the end-to-end jobs; each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the jobs, with restartable progress.
"""

__version__ = "0.1.0"
