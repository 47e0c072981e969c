"""Retail-loan default analytics on Spark: loan book profiling, preparation, training, scoring and explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side Python code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
