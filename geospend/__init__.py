"""Attribute public contract spending to places and legislative districts with Spark."""

__version__ = "0.1.0"
