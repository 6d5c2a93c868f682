"""skyroute: route analytics for airline flight, ticket and airport extracts on Apache Spark.

Every job is a lazy DataFrame plan built from Spark's own expressions, so the same code runs in
local mode and on a cluster. See README.md for the module map.
"""

__version__ = "0.1.0"
