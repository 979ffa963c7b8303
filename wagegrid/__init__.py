"""wagegrid: salary analytics over job-posting tables, built on Spark SQL and MLlib.

The package is organised by role:

* ``functions``  - column expressions (trimming, defaults, tiers, parsing of text fields).
* ``sources``    - readers for the posting tables and the CSV line exports.
* ``operators``  - DataFrame -> DataFrame building blocks (grouped statistics, top-k,
  profiling, cleaning and indexing, the regression pipeline).
* ``plans``      - the named jobs: each takes a SparkSession and the folder holding the
  tables, and returns a DataFrame (writing files where the job calls for it).
* ``streaming``  - Structured Streaming versions of ingest and the running aggregates.
"""

__version__ = "0.1.0"
