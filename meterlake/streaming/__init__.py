"""Structured Streaming jobs that update tables incrementally.

None of them uses a watermark, because telemetry arrives days late and no row may be dropped. Low-cardinality state
(days, hours, models) is kept in Spark's state store. State that grows with traffic (sessions, event ids, users) is
kept in the output tables, where each micro-batch touches only the affected partitions.

Every ``start_...`` function takes streaming DataFrames and an output folder and returns the running query. If a
trigger interval is passed as ``every`` (such as '1 minute'), the query runs until stopped; otherwise it processes
the available data and terminates. For daily costs, cost anomalies and error alerts, read the input using a
``runner.small_state_session``.
"""
