"""When the next request may start, for all senders of a task together.

Requests start at an even pace. After an answer that the destination takes no more for
now (status 429), no sender starts another one until the stated waiting time is over;
where none is stated, the wait doubles each time. From then on requests start further
apart, and draw closer again with each one that is taken.
"""

from __future__ import annotations

import threading
import time

#: First wait in seconds when none is stated, and the longest.
FIRST_WAIT, LONGEST_WAIT = 1.0, 300.0
#: Seconds between requests after a 429, at least; each further one doubles them, each taken request takes a tenth off.
SLOW_GAP, LONGEST_GAP, RECOVERY = 0.1, 60.0, 0.9


class RealTime:
    """The clock of this machine."""

    @staticmethod
    def now() -> float:
        return time.time()

    @staticmethod
    def sleep_until(moment: float) -> None:
        time.sleep(max(0.0, moment - time.time()))


class Pacer:
    """Shared by the sender threads of one task. ``clock`` has ``now()`` and ``sleep_until(moment)``."""

    def __init__(self, gap: float = 0.0, clock=RealTime, not_before: float = 0.0):
        self.least_gap = self.gap = gap
        self.clock = clock
        self.next_start = not_before
        self.next_wait = FIRST_WAIT
        self.lock = threading.Lock()

    def start(self) -> float:
        """Wait for this request's turn; returns the time at which it starts."""
        while True:
            with self.lock:
                now = self.clock.now()
                if now >= self.next_start:
                    self.next_start = now + self.gap
                    return now
                moment = self.next_start
            self.clock.sleep_until(moment)

    def refused(self, stated_wait: float | None) -> None:
        """The destination takes no more requests for now."""
        with self.lock:
            wait = self.next_wait if stated_wait is None else stated_wait
            if stated_wait is None:
                self.next_wait = min(2 * self.next_wait, LONGEST_WAIT)
            self.next_start = max(self.next_start, self.clock.now() + wait)
            self.gap = min(max(2 * self.gap, SLOW_GAP), LONGEST_GAP)

    def taken(self) -> None:
        """The destination has dealt with a request, whatever its answer."""
        with self.lock:
            self.next_wait = FIRST_WAIT
            self.gap = max(self.least_gap, RECOVERY * self.gap if self.gap > SLOW_GAP / 2 else 0.0)
