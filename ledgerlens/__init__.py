"""ledgerlens: Spark-native analytics for account ledgers and storage-node allocation histories.

Every analysis is a function from DataFrames to a lazy DataFrame built from Spark's built-in
expressions, so Catalyst plans it and the work runs on the executors. ``ledgerlens.jobs`` binds
each analysis to the Parquet tables of one folder.
"""

__version__ = "0.1.0"
