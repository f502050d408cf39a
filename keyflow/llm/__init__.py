"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Send this package's functions and classes to the executors, which may not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
