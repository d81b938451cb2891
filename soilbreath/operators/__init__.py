"""DataFrame transformations that turn raw logs and readings into reports.

Every operator works on any number of runs at once; `soilbreath.plans` chains them.
"""
