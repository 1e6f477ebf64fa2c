"""Fault injection for testing crash recovery."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing between two commits."""


def run_until(stage: str, job: Callable[..., object], *args: object) -> None:
    """Run a job that accepts an ``on_stage`` listener, and abort it after ``stage`` commits."""

    def crash_after_stage(completed_stage: str) -> None:
        if completed_stage == stage:
            raise SimulatedCrash(stage)

    with suppress(SimulatedCrash):
        job(*args, on_stage=crash_after_stage)
