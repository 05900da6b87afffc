"""Property valuation and spatial analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value into task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
