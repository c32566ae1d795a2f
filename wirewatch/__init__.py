"""wirewatch: security-news feed collection and reporting on Spark."""

import sys

from pyspark import cloudpickle

# Python tasks (pandas UDFs, mapInPandas) carry this package's functions by
# value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
