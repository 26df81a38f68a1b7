"""Operators that turn a raw text corpus into training data for language models.

Functions that run on executors are sent there whole, so the executors need
the libraries these functions use but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
