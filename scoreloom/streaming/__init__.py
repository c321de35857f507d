"""Structured Streaming jobs that incrementally maintain an output table.

Rows can arrive weeks late and must still be included, so by default no job sets a watermark. Each
job's output is independent of arrival order, micro-batch boundaries and restarts.
"""
