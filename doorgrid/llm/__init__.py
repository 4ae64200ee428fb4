"""Operators that turn a raw text corpus into training data. See ``README.md`` in this folder.

The package is pickled by value and shipped with each task, so it does not need to be installed on
the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
