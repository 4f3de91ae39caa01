"""Spark-native earthquake-catalog lakehouse.

Raw catalog files (as physical lines) are parsed into an all-string Bronze
layer, typed, validated, deduplicated and enriched into Silver, and
summarised into Gold tables that feed business questions, dashboard
queries, data-quality reports and a star schema.  Every step is a
DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
