"""trafficlab: web-traffic, click and text analytics as Spark DataFrame jobs."""

import sys

__version__ = "0.1.0"


def _pickle_functions_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    The few operators that run Python inside tasks (per-partition and
    per-slice functions, sketches) then work on executors where the package is
    not installed.  Deployments that ship it with ``--py-files`` lose nothing.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_functions_by_value()
