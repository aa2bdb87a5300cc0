"""Holdfast: customer churn analytics on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
reusable DataFrame transformations and estimators, ``plans`` contains the batch jobs built from them and
``streaming`` contains the streaming jobs.
"""

__version__ = "0.1.0"
