"""User-behaviour risk analytics on session logs, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
