"""End-to-end jobs over the load tables. Each job is a function
``(spark, data_dir) -> DataFrame``; SQL constants beside a job state
the same result in plain SQL over the tables, for testing."""
