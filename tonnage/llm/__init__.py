"""Operators that prepare web text as training data for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions along, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
