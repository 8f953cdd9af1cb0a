"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Operators read the columns ``doc_id`` and ``text`` and ignore all others, whatever their names.
Null text is treated as empty. Spark partitions and shuffles the work, and tasks use numpy on
slices of bounded size; only a single document must fit in a task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
