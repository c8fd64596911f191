"""Structured Streaming jobs over operations that arrive as files.

Operations can arrive weeks late and must still be counted, so no job uses a watermark. Each job writes the same
output regardless of arrival order, micro-batch boundaries and restarts.
"""
