"""Data quality, performance and loss analysis for fleets of solar plants, on Apache Spark."""

from sunledger.functions.clock import Grid, Period
from sunledger.plans.fleet import Fleet
from sunledger.session import build_session
from sunledger.settings import Settings
from sunledger.sources.tables import Warehouse

__all__ = ["Fleet", "Grid", "Period", "Settings", "Warehouse", "build_session"]
