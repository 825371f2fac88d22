"""fleetlog: Spark DataFrame operators for fleet messaging telemetry.

Raw uplink envelopes from low-power radio devices become decoded frames;
captured message-server logs become a typed event log; both become
reliability, delay, signal, presence and energy tables.  Every operator is
a DataFrame-to-DataFrame function, so batch and Structured Streaming jobs
compose them with ``DataFrame.transform``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value for Python workers.

    Grouped-map and map-in-pandas jobs run package code in Python workers;
    shipping it by value means workers need no copy of the package on their
    path.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
