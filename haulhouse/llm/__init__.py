"""Operators that prepare text, conversations and embeddings for training language models.

Each module implements one operator as a Spark job. `kernels` holds the array code that runs inside its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
