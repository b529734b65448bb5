"""Fund and portfolio analytics on Apache Spark.

The package turns raw fund metric snapshots, dividend records, a security
master, daily price bars and investor holdings into screens,
recommendations, portfolio statistics, direction-model features and text
briefs for batch language-model inference.  Everything is expressed with
DataFrame and MLlib operations so that Catalyst plans the work and it
scales with the cluster.

Layout:

* ``functions`` - column expressions (ticker normalization, strict dates,
  text formatting, JSON extraction).
* ``sources`` - table readers with declared schemas, CSV readers, writers.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``models`` - MLlib fits and a data-parallel recurrent model.
* ``plans`` - end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
