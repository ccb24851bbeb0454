"""ledgerlake: warehouse inventory analytics on Spark DataFrames.

The library turns raw inventory feeds (movements, stock snapshots, site
inventory extracts, receipt cost layers and orders) into stock balances, cost
layers, valuations, KPI summaries, audit trails and integrity reports. Every
operator is a plain function from DataFrames to DataFrames, so the same code
runs on a laptop and on a large cluster; only the modules in ``sources`` and
``streaming`` read or write storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
