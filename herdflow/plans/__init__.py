"""Entry points that run each job against a directory of the platform's tables.

Each public function takes a Spark session and that directory, and returns the job's result. Jobs
that write output get a new directory under ``spark.checkpoint.dir``, and streaming jobs run until
all input is processed. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the
function holds the equivalent DuckDB query, and the tests compare the two.
"""
