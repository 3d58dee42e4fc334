"""Structured Streaming jobs that keep the lake up to date as files arrive.

No job uses a watermark, because a correction to a bar may arrive years late and must still be applied.
State is persisted in tables, and every sink is idempotent when a micro-batch is replayed.
"""
