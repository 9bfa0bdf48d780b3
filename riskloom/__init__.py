"""Loan-default modelling on Apache Spark: preparation, training, evaluation and run tracking."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
# Everything they reference is serialised too, so pass them plain values rather than estimators or DataFrames.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
