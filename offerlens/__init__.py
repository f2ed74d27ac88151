"""Collect, clean and analyse price snapshots of a GPU rental market on Apache Spark."""

__version__ = "0.1.0"
