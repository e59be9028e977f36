"""Last-touch revenue attribution for web clickstream feeds on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame operators),
``sources`` (readers and the report sink), ``plans`` (whole jobs and named queries) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
