"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. Its Python code is pickled by value, so
executors need its third-party dependencies but not flowsieve itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
