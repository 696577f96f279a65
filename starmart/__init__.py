"""starmart: star-schema analytics on count-weighted birth records, on Spark.

* ``starmart.functions`` - column expressions and domain vocabularies
* ``starmart.sources`` - tables, delivered CSV files, relational databases
* ``starmart.operators`` - keys, size-checked broadcasts, star joins, check reports
* ``starmart.plans`` - the jobs: conforming, loading, reports, dashboard, checks, audits, allocation
* ``starmart.streaming`` - Structured Streaming ingestion of the feed

Every job comes as ``name_of(frames, ...)`` over DataFrames and as
``name(spark, folder)`` over a folder of Parquet tables named after the tables.
"""
