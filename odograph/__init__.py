"""Fleet telemetry warehouse and analytics on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
