"""Fixtures for the test suite (defined in support.py, shared with other suites)."""

from support import duck, spark

__all__ = ["duck", "spark"]
