"""tradelake: Spark jobs that load and curate exchange market data.

Recorded API responses become typed reference tables and daily price history;
dividend pages become a dividend table; a task ledger tracks each load. Every
job is a DataFrame plan, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "tables"]
