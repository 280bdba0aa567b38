"""Python kernels that run inside Spark tasks, each on a bounded amount of data.

They depend only on NumPy and Arrow and are pickled by value, so this package does not need to be
installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
