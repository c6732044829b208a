"""Spark jobs for a company's operational data: clinical feeds, cloud costs, courses and more."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
