"""Medallion pipelines for a paged brewery directory, built on Spark DataFrames.

Bronze: the page log of directory fetch runs is decoded and each successful run
is landed as a timestamped raw snapshot.  Silver: the newest snapshot is cleaned
into a table partitioned by country and state.  Gold: count reports and rankings
over silver.  History, quality and streaming jobs reuse the same operators.
"""

__version__ = "0.1.0"
