"""Operators that prepare a text corpus for language model training. The rest of the library doesn't depend on them."""

import sys

from pyspark import cloudpickle

# Pickle by value so the code is serialized with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
