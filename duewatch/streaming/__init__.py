"""Structured Streaming jobs that update results as contacts, snapshots and files arrive.

Late data can arrive weeks later and must still be included, so no job sets a watermark. Each job
keeps its state small instead, and produces the same result regardless of micro-batch boundaries.
"""
