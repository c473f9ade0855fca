"""Structured Streaming entry points.

Each starts a query and returns it. Progress is checkpointed to a directory chosen by the caller. Restarting
with the same directories resumes from the last run without losing or duplicating output.
"""
