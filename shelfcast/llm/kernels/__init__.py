"""NumPy and Arrow kernels that run on executors, one batch of texts at a time.

Cross-document operations such as counting, grouping and joining are left to Spark. The kernels are
pickled by value and shipped with the job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
