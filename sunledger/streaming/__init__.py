"""Structured Streaming jobs that update warehouse tables as readings arrive.

Jobs in ``totals``, ``alerts`` and ``ingest`` accept arbitrarily late readings and revise their
results. No watermark could evict their state, so they keep it in day-partitioned tables instead.

Jobs in ``gap_events``, ``daily_close`` and ``underperformance`` emit final results. They wait for
the allowed lateness, keep pending results in Spark's state store, and quarantine late rows.

Every write is tagged with its micro-batch label, so replaying a batch is idempotent.
"""
