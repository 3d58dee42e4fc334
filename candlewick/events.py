"""Structured events for reporting job progress and failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

logger = logging.getLogger("candlewick")


@dataclass(frozen=True)
class Event:
    """The outcome of a job step on a table, with its metrics."""

    step: str
    subject: str
    facts: Mapping[str, object] = field(default_factory=dict)
    failure: bool = False


Reporter = Callable[[Event], None]


def log_event(event: Event) -> None:
    """Log an event as a single line. This is the default reporter."""
    details = " ".join(f"{name}={value!r}" for name, value in event.facts.items())
    logger.log(
        logging.WARNING if event.failure else logging.INFO,
        "%s %s %s",
        event.subject,
        event.step,
        details,
    )


@contextmanager
def task(name: str, report: Reporter) -> Iterator[None]:
    """Report a failure event if the workflow task raises, then re-raise so downstream tasks do not run."""
    try:
        yield
    except Exception as error:
        report(Event("failed", name, {"error": str(error)}, failure=True))
        raise
