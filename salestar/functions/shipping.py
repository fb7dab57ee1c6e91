"""Let Python workers run this package's task functions without installing it.

Functions that run inside Spark tasks (pandas UDFs, Arrow batch maps, state
functions) are pickled with the plan.  Modules registered here are pickled by
value, so executors need neither the package on their path nor a shipped
archive.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
