"""Exact, skew-tolerant replacements for window functions, joins and medians.

A monitoring station records a single run for years, and all readings past the end of its schedule
are assigned to the last cycle. Neither a run nor a slot can therefore be assumed to fit in one task.
"""
