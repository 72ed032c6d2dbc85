"""accesslens: web-server access-log analytics on Apache Spark.

Reads Common Log Format files and typed request records, turns them into a
request table, and answers questions about traffic: each day's most
requested URLs and most active visitors, visits, errors, data quality of
the deliveries, and more.  Everything runs as Spark DataFrame plans.

Subpackages:
  functions  column expressions (log-line fields, missing values, hosts)
  sources    table and log-file readers, report writers
  operators  DataFrame -> DataFrame building blocks
  plans      ready-made jobs over a data folder: ``job(spark, folder)``
  streaming  Structured Streaming jobs
"""
