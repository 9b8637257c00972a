"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. See its README for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
