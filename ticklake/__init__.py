"""A market-tick lakehouse on PySpark: streaming ingestion, marts, quality and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
