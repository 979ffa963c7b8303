"""Named jobs. Each takes a SparkSession and the folder holding the tables and returns a
DataFrame; ``*_SQL`` constants beside them restate results in SQL for cross-checking."""
