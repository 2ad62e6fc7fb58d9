"""Structured Streaming jobs: running customer counts, order-limit alerts,
daily units with allowed lateness, and continuous line-item loads."""
