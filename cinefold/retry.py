"""Exponential backoff for calls to the database and the search engine."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Try up to ``attempts`` times; the delay starts at ``first_wait`` seconds and doubles."""

    attempts: int = 7
    first_wait: float = 0.1

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.first_wait < 0:
            raise ValueError(
                "A retry policy needs at least one attempt and no negative wait."
            )

    def run(
        self, action: Callable[[], Result], transient: Callable[[Exception], bool]
    ) -> Result:
        """Call ``action`` with retries. Re-raise on a non-transient error or the final attempt."""
        for attempt in range(self.attempts - 1):
            try:
                return action()
            except Exception as error:
                if not transient(error):
                    raise
                delay = self.first_wait * 2**attempt
                logging.getLogger(__name__).warning(
                    "Trying again in %.1f s: %.300s", delay, error
                )
                sleep(delay)
        return action()
