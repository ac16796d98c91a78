"""tributary: event analytics on Spark.

A library of DataFrame operators for behaviour, order, ad and text event
data: decoding of message-broker records, running and distinct aggregates,
event- and arrival-time windows, late-data handling, top-N rankings, window,
interval, lookup, change-log and address-range joins, keyed state with
expiry and timers, user-defined functions and replay-safe sinks.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions so that Catalyst can prune, push down and plan it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
