"""Structured Streaming jobs that update tables incrementally as rows arrive.

None of them sets a watermark: late data is never dropped, and the resulting tables are the same
regardless of batch boundaries, arrival order and restarts.
"""
