"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
