"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late rows are never dropped, so there are no watermarks. Each job keeps its state in stored tables
partitioned by period, and a micro-batch reads only the periods it affects.
"""
