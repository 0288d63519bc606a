"""prodlens: product analytics and experimentation on Spark DataFrames.

Subpackages:

* ``sources``   – table schemas, readers and sinks (Parquet, CSV, JDBC, partitioned tables)
* ``functions`` – Column expressions: text clean-up, geography, distribution tails
* ``operators`` – reusable DataFrame operators: de-duplication, funnels, cohorts,
  distributed ranks and quantiles, hypothesis tests
* ``plans``     – the analyses themselves, one module per subject
* ``streaming`` – incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
