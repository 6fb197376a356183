"""Structured Streaming jobs that incrementally update warehouse tables.

Late quotes are always accepted, so a watermark cannot bound the state store. Most jobs therefore
keep their state in the target table. A micro-batch rewrites only the affected dates or, for tables
without date partitions, appends partial rows that are merged on read. Each job resumes from its
checkpoint in the warehouse and applies every batch exactly once.
"""
