"""NumPy helpers that run inside Spark tasks on Arrow batches.

They cover the few steps that are awkward or impossible in SQL: recursive forecasting, tree traversal,
products at many lags, and solving small linear systems. Spark groups and aggregates the data beforehand.
The helpers are pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
