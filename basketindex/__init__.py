"""Personal price indexes for every cardholder, computed on Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``sources``: readers, stored tables and the shared working directory.
- ``models``: the few NumPy routines that run inside tasks.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``plans`` and ``streaming``: jobs that read from and write to storage.
- ``queries``: every report and job as a function of a session and a data directory.
"""

__version__ = "0.2.0"
