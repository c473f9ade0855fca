"""Batch entry points.

Each job takes input paths and an output directory, writes to named subdirectories and returns its main
result read back from disk. Inputs are opened first, so a missing input fails the job before anything is written.
"""
