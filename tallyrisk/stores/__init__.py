"""Tables that are updated incrementally from CSV deliveries.

Each run writes its side outputs first and commits its table last. Output from a run that stops before the
commit is ignored, and a rerun after the commit is a no-op because its files are already applied.
"""
