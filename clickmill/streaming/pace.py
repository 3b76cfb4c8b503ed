"""Repeating a job at a pace until someone asks it to stop."""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd


@contextmanager
def stop_on_interrupt() -> Iterator[threading.Event]:
    """An event that Ctrl-C sets, instead of breaking off the work in progress."""
    asked = threading.Event()
    if threading.current_thread() is not threading.main_thread():  # only the main thread gets signals
        yield asked
        return
    before = signal.signal(signal.SIGINT, lambda *_: asked.set())
    try:
        yield asked
    finally:
        signal.signal(signal.SIGINT, before)


def repeat(run: Callable[[], object], every: str | None, should_stop: Callable[[], bool] = lambda: False) -> int:
    """Call ``run`` once, or with ``every`` (such as ``1 minute``) again and again; returns how often.

    Ctrl-C or ``should_stop`` ends it after the run in progress. A run that
    takes longer than ``every`` is followed by the next at once.
    """
    runs = 0
    with stop_on_interrupt() as asked:
        while True:
            due = time.monotonic() + pd.Timedelta(every or 0).total_seconds()
            run()
            runs += 1
            while every and time.monotonic() < due and not asked.is_set() and not should_stop():
                asked.wait(min(1.0, max(0.0, due - time.monotonic())))
            if not every or asked.is_set() or should_stop():
                return runs
