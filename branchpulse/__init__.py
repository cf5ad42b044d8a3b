"""branchpulse: customer-review analytics for bank branches on Apache Spark.

The package collects map reviews of bank places, loads them into a stored review
table, removes duplicates, cleans the text, labels language, sentiment and topic,
builds and checks a star schema, exports a flat dashboard table and answers the
dashboard questions. Every step is a DataFrame -> DataFrame function; I/O stays in
``branchpulse.sources`` and the runnable jobs live in ``branchpulse.plans`` and
``branchpulse.streaming``.
"""

__version__ = "0.1.0"
