"""Blotter: Spark jobs that turn police incident exports into reports and warehouse tables."""

__version__ = "0.2.0"
