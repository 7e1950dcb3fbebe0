"""Training-corpus operators: quality, duplicates, contamination, mixing, token files and models.

Functions that run in Python workers are shipped by value, so executors need
numpy and the like but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
