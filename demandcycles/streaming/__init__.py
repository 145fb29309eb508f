"""Structured Streaming jobs that update result tables as files arrive.

Demand rows may arrive months late and must still be included, so no job sets a watermark. Each job
commits its batch ID atomically with the data in its target tables, so replaying a batch after a
restart is idempotent.
"""
