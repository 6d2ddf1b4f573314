"""quarry: Spark-native batch and streaming jobs for web logs, ratings and text.

The package is a set of ``DataFrame -> DataFrame`` building blocks
(``functions``, ``operators``), table readers and writers (``sources``,
``sinks``), ready-made jobs over the project's tables (``plans``) and their
Structured Streaming counterparts (``streaming``).
"""

__all__ = ["session"]
