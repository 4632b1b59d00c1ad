"""Collect, store, validate, analyse and publish securities prices on Apache Spark."""

__version__ = "0.1.0"
