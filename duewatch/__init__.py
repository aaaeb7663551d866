"""Spark jobs for daily monitoring of a debt-collection portfolio."""

import sys

from pyspark import cloudpickle

from duewatch.config import DateMode, Settings
from duewatch.session import build_session

__all__ = ["DateMode", "Settings", "build_session"]

# Pickle by value so that functions running on executors are serialized with their tasks. The
# package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
