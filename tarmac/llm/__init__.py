"""Preparing text corpora for language-model training: deduplication, filtering,
decontamination, scans and mixing, each as Spark jobs over whole tables.
"""

import sys

from pyspark import cloudpickle

# Task code travels with its job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
