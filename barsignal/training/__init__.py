"""Logistic regression training. Each pass over the examples is a Spark job that returns only sums to the driver."""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so that it needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
