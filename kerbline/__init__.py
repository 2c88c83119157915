"""Motorsport timing and telemetry analytics on Spark, from API ingestion to lap comparisons."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the few executor-side functions by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
