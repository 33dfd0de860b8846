"""NumPy routines that run on batches inside Spark tasks.

They cover only what SQL cannot express: time series recurrences and distances within a block.
Arrays have one column per series, so a batch of cards is fitted in one vectorised pass.
"""

import sys

from pyspark import cloudpickle

# Pickle the routines by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
