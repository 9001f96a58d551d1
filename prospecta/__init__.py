"""prospecta: company-registry lead analytics on Spark.

The package turns monthly snapshots of a national company registry into a scored,
grouped and segmented table of sales leads for one economic activity. Every step is a
DataFrame transformation, so the same code runs on a laptop session and on a cluster.

Layout:
    functions/  column expressions (parsing, flags, formatting, rounding)
    operators/  DataFrame -> DataFrame steps (extract, features, score, groups, segments)
    sources/    readers for registry tables, stored extracts and the landing folder
    sinks/      writers for extracts, lead tables, segments and contact files
    plans/      end-to-end jobs that take a SparkSession and a data folder
    streaming/  Structured Streaming jobs for landing archives and site state
"""

__version__ = "0.1.0"
