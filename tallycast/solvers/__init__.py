"""NumPy implementations of numerical routines that have no equivalent Spark expression.

They run inside tasks on series that Spark has already aggregated, gap-filled and partitioned.
All surrounding logic (holdout splits, calendars, intervals, errors, flags) stays in Spark.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
