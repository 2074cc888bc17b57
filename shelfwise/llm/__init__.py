"""Preparing text corpora for training language models, as Spark jobs.

Functions of this package that run inside tasks travel with the task, so
executors need numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
