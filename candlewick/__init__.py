"""Candlewick: daily price bars, technical indicators and trading signals on Apache Spark.

Landed market-data responses are processed into Bronze (raw bars), Silver (one valid bar per symbol and date),
Gold (indicators) and Signals. Each derived layer is published only after its audit passes.
"""

__version__ = "0.1.0"
