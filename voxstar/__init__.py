"""voxstar: customer-feedback analytics on Apache Spark.

The package turns landed feedback CSV records into a raw layer, cleans them into a
star-schema warehouse, answers rating and sentiment reports over that warehouse,
trains a TF-IDF sentiment classifier with Spark ML and exports the results.

Every operator is a DataFrame-in, DataFrame-out function, so Catalyst sees whole
plans: filters reach the Parquet scans and aggregations run map-side before their
shuffle. Where Python runs inside tasks, it works on Arrow batches.

Layout:

* ``sources``   readers and writers: tables, landed CSV files, CSV exports and JDBC.
* ``functions`` column expressions: text-to-type parsing, calendar parts, text tokens.
* ``operators`` the data work: landing checks, first-wins loads, cleaning, the
  warehouse loads, reports, profiling, text features, the classifier, sketches.
* ``plans``     jobs that chain operators and write tables, plus one function per
  named query taking ``(spark, tables_dir)``.
* ``streaming`` Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
