"""scorestar: benchmark-assessment analytics on Spark.

Raw student, school and test-result extracts become a typed star schema, are
checked by declarative data-quality rules, and feed proficiency, growth and
intervention reports plus dashboard datasets.  Every step is a function from
DataFrames to a DataFrame, so Catalyst plans each report as one query.
"""

from scorestar.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
