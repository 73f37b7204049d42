"""Structured Streaming jobs that update tables as new data arrives.

No job uses a watermark, because results can arrive months late and must still be included.
"""
