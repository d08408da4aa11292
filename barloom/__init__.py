"""Barloom: a market price store, feature builder and forecast service on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
