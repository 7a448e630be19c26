"""darkscope: threat-intelligence analytics over marketplace listings and forum posts on Spark.

The library is a set of DataFrame operators (``darkscope.operators``), column functions
(``darkscope.functions``), table readers (``darkscope.sources``), batch jobs that read the
tables and run one report each (``darkscope.plans``) and Structured Streaming jobs
(``darkscope.streaming``).
"""

import sys

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle the package's functions by value, so Python workers that cannot import it
    (executors without the package installed) still run its vectorised helpers."""
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError, AttributeError):
        pass


_ship_with_tasks()
