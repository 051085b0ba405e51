"""ledgerlens: keyed-event and text analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions so that Catalyst plans,
partitions and shuffles the work:

* ``sources``   -- declared schemas and readers for tables, text folders and topics
* ``functions`` -- column expressions (tokenizers, renderers, validity rules)
* ``operators`` -- cleaning, per-key ordered scans, alert rules, time windows,
                   and a generic keyed state processor
* ``streaming`` -- Structured Streaming jobs and exactly-once sinks
* ``plans``     -- the named analytics jobs, each taking ``(spark, root)``
"""

__version__ = "0.1.0"


def ship_by_value() -> None:
    """Serialize this package's code with the Python functions sent to executors.

    Operators that run Python on executors (keyed state machines, stream
    processors) call this, so the package need not be installed there; an
    installed copy works the same way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
