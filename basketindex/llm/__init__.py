"""Operators that turn a raw text corpus into training data.

Nothing else in the library imports this package. Documents are rows with an integer ``doc_id``
and a ``text``. Each operator first selects the columns it reads, so other columns may have any
name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
