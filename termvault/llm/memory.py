"""A bounded memory for results that tasks of one Python process need again and again."""

from __future__ import annotations

from collections.abc import Callable


class Memory(dict):
    """Remembers ``make(key)`` for the keys used lately.

    Once ``most`` keys are held they turn old, and old keys that aren't asked for again before
    the next ``most`` have come are forgotten; so at most twice ``most`` are held. Results of
    long text keys are made anew each time.
    """

    def __init__(self, make: Callable, most: int, longest: int = 64):
        self.make = make
        self.most = most
        self.longest = longest
        self.old: dict = {}

    def __missing__(self, key):
        if key in self.old:
            value = self.old[key]
        else:
            value = self.make(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
