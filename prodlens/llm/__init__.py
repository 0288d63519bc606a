"""Preparation of text corpora for language-model training, as Spark jobs.

Code that runs on the executors travels with the tasks, so they need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
