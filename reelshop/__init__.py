"""Spark jobs for an online film shop: catalogue, customers, orders and their feeds.

The package is organised by what a data team runs:

* ``sources``   -- declared table schemas, readers and writers (Parquet, JSON, JDBC).
* ``functions`` -- small column helpers shared by operators (years, money, hashes, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks: reports, migration, integrity
  checks, change application, documents, graph, profiles and user records.
* ``plans``     -- jobs of ``(spark, data_dir, ...)`` that read the shop tables, run
  operators, write their outputs and return the result.
* ``streaming`` -- Structured Streaming versions of the change-driven jobs.
"""
