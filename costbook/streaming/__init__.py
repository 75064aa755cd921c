"""Structured Streaming jobs that update results incrementally as documents arrive.

Late-arriving accounting documents must never be dropped, so these jobs set no watermark. Each job
stores its checkpoint and results under one location and resumes from there on restart.
"""
