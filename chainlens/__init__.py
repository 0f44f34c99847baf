"""Ledger analytics on Spark.

Loads the block, transaction, input and output tables of an unspent-output
ledger, resolves every input to the output it spends, selects labelled and
sampled addresses, derives sixty per-address features and trains and evaluates
classifiers of illicit addresses with Spark MLlib.  Every step is a DataFrame
plan; nothing is collected to the driver except small metric rows.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "ml", "streaming"]
