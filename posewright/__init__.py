"""Pose features and classifier comparison on Apache Spark.

``plans`` contains the end-to-end jobs, ``operators`` and ``models`` contain their building blocks, and
``queries`` provides ready-made entry points over a directory of Parquet tables.
"""

__version__ = "0.1.0"
