"""Operators for preparing language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so that executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
