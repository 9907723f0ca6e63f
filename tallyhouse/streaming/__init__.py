"""Structured Streaming jobs that update tables as files arrive.

These jobs accept arbitrarily late data, so their state can never be evicted. It is therefore kept in partitioned
tables rather than in the executors' state stores, and each micro-batch rewrites only the affected partitions.
"""
