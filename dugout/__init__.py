"""dugout: pitch-level baseball analytics on Spark DataFrames.

The package turns a raw pitch feed into typed pitch and plate-appearance
tables, validates the dimension tables it is checked against, and computes
batting, pitching and run-value reports.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions``  column-level building blocks (parsing, rates, flags)
* ``operators``  DataFrame -> DataFrame transforms (cleaning, plate
  appearances, keys, data quality, deduplication)
* ``sources``    reading the landed feed and writing/reading tables
* ``plans``      reports and end-to-end jobs built from the operators
* ``streaming``  Structured Streaming versions of the ingest jobs
* ``jobs``       one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
