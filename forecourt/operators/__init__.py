"""Skew-safe DataFrame building blocks that know nothing about filling stations."""
