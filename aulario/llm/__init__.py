"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Either may be null, and neither
has to be unique. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. Any module that a task
# references is serialized in full, so tasks reference only modules with no Spark dependency.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
