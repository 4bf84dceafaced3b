"""Prepare text corpora for language model training: filter, deduplicate, redact, mix and pack.

Operators read only the columns they specify, usually ``doc_id`` and ``text``, and ignore the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
