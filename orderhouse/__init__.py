"""A Spark warehouse that turns CSV exports of restaurant deliveries into marts and forecasts."""

from orderhouse.session import build_session
from orderhouse.sources.lake import Lake

__all__ = ["Lake", "build_session"]
