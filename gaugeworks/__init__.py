"""Spark jobs for home climate sensors, container metrics and their ingestion pipelines."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
