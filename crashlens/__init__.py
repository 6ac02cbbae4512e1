"""crashlens: validation, description, clustering and classification of incident reports on Spark.

The package's Python helpers used inside tasks (the few pandas UDFs and the trainer's batch
functions) are pickled by value, so executors only need PySpark, pandas and NumPy installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
