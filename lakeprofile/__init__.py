"""lakeprofile: data cataloguing, profiling and partition auditing on Spark.

The package is organised by role:

* ``functions``  - column expressions shared by every job (payload bytes,
  missing-value predicates, percentage formatting, identifier quoting).
* ``sources``    - readers, writers, catalog table management, relational
  (JDBC) views and the message/broker encoding used to publish reports.
* ``operators``  - DataFrame-in, DataFrame-out analyses: column profiles,
  table quality, disk and runtime partition audits, catalog dictionaries,
  relational dictionaries and dashboard counters.
* ``streaming``  - Structured Streaming ingestion and running aggregates
  over broker records and dropped files.
* ``plans``      - end-to-end jobs that wire sources, operators and sinks
  together; each takes ``(spark, data_dir)`` and returns a DataFrame.

Every analysis is a lazy DataFrame built from Spark's built-in expressions;
no row data is collected to the driver.
"""

__version__ = "0.1.0"
