"""fundloom: fund sales and holdings analytics on Spark.

Operators take and return DataFrames.  They credit trades and holdings to
branches and managers by prioritised rules, resolve sales channels and
investor regions, keep FIFO and moving-average cost ledgers, rebuild
recurring investment plans, number hierarchies, ingest registrar feeds and
build daily holdings and customer metrics.
"""

__version__ = "0.1.0"
