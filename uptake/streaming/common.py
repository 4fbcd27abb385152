"""Trigger and query helpers shared by the streaming jobs."""

from __future__ import annotations

DEFAULT_TRIGGER = "10 seconds"


def with_trigger(writer, trigger=DEFAULT_TRIGGER):
    """``trigger`` is a processing-time interval, ``"availableNow"`` or ``"once"``."""
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)
