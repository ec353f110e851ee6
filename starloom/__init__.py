"""Star schemas and OLAP marts for health statistics, built with Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Serialise the array code by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
