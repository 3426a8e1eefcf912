"""Continuous loading and monitoring with Structured Streaming.

These jobs never drop late data, and their results do not depend on micro-batch boundaries or restarts.
"""
