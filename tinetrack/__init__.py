"""Telemetry analytics for forklift and tow-truck fleets on Apache Spark.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers and writers for logs, uploads, stores and databases.
* ``model``: the classifier that predicts whether a vehicle is loaded or empty.
* ``plans``: batch jobs and reports composed of the above.
* ``streaming``: jobs that incrementally update tables as data arrives.
"""

__version__ = "0.2.0"
