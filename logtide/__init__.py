"""logtide: keyed event-log analytics on Spark.

DataFrame operators for topic logs (records with a key, value, timestamp,
headers and a position), usable on batch tables and Structured Streaming:
per-record transforms and routing, running aggregates and their changelogs,
event-time windows with late data, interval, as-of and lookup joins,
reconciliation, latest-value and history tables, snapshots, bad-record
handling and transactional delivery.
"""
