"""Operators that prepare documents for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so the
# package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
