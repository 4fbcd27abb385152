"""uptake: adoption metrics of open-source projects on Spark.

Landed API and web responses, weekly repository-hit totals and a message log
become metric readings, messages and a settled time-series store.  Every
operator is a function from DataFrames to a DataFrame; the jobs in
``uptake.plans`` and ``uptake.streaming`` read tables from a folder and write
their outputs beside Spark's checkpoint folder.
"""

__version__ = "0.1.0"
