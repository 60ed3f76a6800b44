"""Operators for preparing text corpora: filtering, deduplication, decontamination and scoring."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel whole, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
