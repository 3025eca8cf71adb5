"""Operators that prepare text, pages and embeddings for language-model training.

Their Python functions travel to the executors by value, so a cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
