"""Preparing text corpora for language-model training: cleaning, scoring, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that call
# them, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
