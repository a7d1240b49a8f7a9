"""starloom: dimensional data-warehouse jobs on Spark.

Cleans raw sales and workforce staging tables, checks keys and constraints,
assigns surrogate keys, builds star and snowflake schemas, maintains slowly
changing dimensions (types 1, 2 and 3), generates calendar dimensions and
periodic snapshot facts, and answers the sales and workforce reports over
them.  Every step is a DataFrame transformation planned by Catalyst; jobs
that persist results write Parquet under a warehouse root taken from the
session (see :mod:`starloom.session`).
"""

__version__ = "0.1.0"
