"""eventlens: event, clickstream, fraud and recommendation analytics on Spark.

Every public operator takes and returns Spark DataFrames; the job functions in
``eventlens.plans`` read the input tables from a folder and return a result
DataFrame, and ``eventlens.jobs`` runs any of them from the command line.
"""

__version__ = "0.1.0"
