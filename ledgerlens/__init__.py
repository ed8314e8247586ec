"""ledgerlens: data-quality, reconciliation, SLA and BI-extract operators on Spark DataFrames.

Operators are plain functions from DataFrames to lazy DataFrames, so they compose with
``DataFrame.transform`` and run on any table that has the needed columns. Jobs in
``ledgerlens.plans`` read tables from a folder, run several operators for one ``as_of`` and
write their side outputs; ``ledgerlens.streaming`` keeps the same results up to date as rows
arrive.
"""

__version__ = "0.1.0"
