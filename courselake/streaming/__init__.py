"""Structured Streaming jobs for the course catalogue.

By default, each job processes the available data and stops, resuming from its checkpoint on the
next run. Pass a trigger interval as ``every`` to keep it running. No job uses a watermark: data
can arrive days late, and late rows must not be dropped.
"""
