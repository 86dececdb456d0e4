"""campusflow: school-network reporting on Spark.

Reusable DataFrame operators (``operators``, ``functions``), sources and
sinks (``sources``), report plans over DataFrames (``plans``), incremental
refresh (``streaming``) and table-reading jobs (``jobs``) that tie them to a
folder of landed Parquet tables.
"""

__version__ = "0.1.0"
