"""bookingscope: booking-log and search-feed analytics as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (field splitting, strict integer and
  lenient timestamp parsing, draws, TSV formatting);
* ``sources``   - log lines from tables or raw text, log layouts, sinks;
* ``operators`` - counting, ranking, sampling, quantiles, sessions, graphs;
* ``plans``     - the end-to-end jobs;
* ``streaming`` - incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
