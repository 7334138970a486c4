"""salesmart: a retail sales warehouse on Spark.

Stages transactional sales data, checks its quality, builds a star schema with
deterministic surrogate keys, maintains dimensions with type-1 and type-2
updates, and answers sales, peak-day, monthly, top-seller and geographic
questions on both the normalized and the dimensional model.

Every operator is a function from DataFrames to a lazy DataFrame. Only the
modules under ``plans`` and ``streaming`` and the storage helpers write.
"""

__version__ = "0.1.0"
