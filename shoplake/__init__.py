"""shoplake: a Spark-native real-time shop warehouse.

Raw inputs are message topics (app logs, row-level and statement-level
database change capture) and consumer offset commits.  The library turns
them into dimension snapshots, an enriched order-line wide table with each
payment split to the cent, a daily-active-device table, and the dashboard
metrics computed from those tables.  Every rule is a DataFrame function, so
the same code runs as a batch job or inside a Structured Streaming
micro-batch.
"""

__all__ = ["session"]
