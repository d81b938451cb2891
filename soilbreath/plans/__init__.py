"""Operator pipelines that expose each stage by name.

A plan builds each stage lazily on first access. It also materializes intermediate tables that are
reused by several downstream stages or whose size is needed to plan a join. Accessing a stage may
therefore trigger Spark jobs.
"""

from soilbreath.plans.feed import FeedPlan
from soilbreath.plans.flux import FluxPlan
from soilbreath.plans.logs import LogPlan
from soilbreath.plans.reports import read_report_lines

__all__ = ["FeedPlan", "FluxPlan", "LogPlan", "read_report_lines"]
