"""shopflow: batch and streaming e-commerce analytics on Spark DataFrames.

The package turns app log topics, a database change feed, a visit log and a
wide-column profile store into analytical tables: daily active devices, order
facts and revenue totals, coupon-abuse alerts, a sale-detail wide table,
regional top-product reports, product search and cell-store reads.

Layout:

* ``functions``  -- column expressions and SQL-registered functions
* ``operators``  -- reusable DataFrame -> DataFrame building blocks
* ``sources``    -- readers (files, JDBC, table streams, a replayable line source)
* ``sinks``      -- writers (partitioned files, keyed upserts, JDBC)
* ``streaming``  -- Structured Streaming jobs and windowed aggregates
* ``plans``      -- end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
