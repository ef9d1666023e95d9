"""ordersmith: batch analytics on retail orders, warehouse tables and card payments, on Spark.

Every job is a DataFrame, Spark SQL or MLlib plan. Packages:

- ``sources``   declared schemas and readers (Parquet, text, CSV, JSON, ORC, fixed width, JDBC)
- ``sinks``     writers that save a DataFrame and hand back what was written
- ``functions`` column expressions: money in cents, date parsing, status text
- ``operators`` reusable DataFrame transformations: revenue, joins, sets, windows, tables, fraud
- ``plans``     named jobs that bind the operators to a folder of shop tables
- ``streaming`` Structured Streaming jobs over the order feed
- ``workspace`` shared folders for files that jobs write and read back
"""
