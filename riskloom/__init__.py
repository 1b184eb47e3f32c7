"""Credit-risk analytics on Spark: from raw application files to a tuned, explained model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
