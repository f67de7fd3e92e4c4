"""Structured Streaming jobs that incrementally update tables as file deliveries and order lines arrive.

Lines can arrive several quarters late and duplicates must be detected at any age, so no job uses a watermark.
"""
