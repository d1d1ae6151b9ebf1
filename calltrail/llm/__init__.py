"""Operators that prepare text for training language models.

They score, filter, deduplicate, tokenise, format and pack documents. Spark partitions and
shuffles the data; NumPy and Arrow run inside the tasks, on slices of bounded size.
"""

import sys

from pyspark import cloudpickle

# Serialise the task code with each job, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
