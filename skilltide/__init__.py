"""Spark analytics that derive skill demand per role from job-board responses."""

from skilltide.builtin_rules import default_rules
from skilltide.dataset import open_dataset
from skilltide.plans.report import Report
from skilltide.plans.warehouse import Warehouse
from skilltide.session import build_session
from skilltide.sources.landing import LandingZone

__all__ = [
    "LandingZone",
    "Report",
    "Warehouse",
    "build_session",
    "default_rules",
    "open_dataset",
]
