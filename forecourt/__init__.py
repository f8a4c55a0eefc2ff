"""Forecourt: a Spark lakehouse for a national registry of filling stations."""

__version__ = "0.1.0"
