"""Loglathe: reports, searches and diagnostics over application logs, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that tasks call by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
