"""End-of-day processing of equity trade and quote ticks on Spark."""

from afterbell.settings import Settings

__all__ = ["Settings"]
