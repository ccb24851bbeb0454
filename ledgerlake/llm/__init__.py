"""Preparation of text corpora for training language models.

Nothing else in the library imports this subpackage. Its Python functions travel
to the executors by value, so a cluster needs no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
