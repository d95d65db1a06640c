"""Demand models, hyperparameter studies, run tracking and recommendations on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
