"""What a worker keeps about the words that it has seen."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """``compute(word)`` for each word that is looked up, worked out once. After
    ``limit`` characters of new words, those that don't come up again are forgotten."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        self.compute = compute
        self.limit = limit
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        if self.size > self.limit:
            self.older, self.size = dict(self), 0
            self.clear()
        found = self.older.pop(word, None)
        if found is None:
            found = self.compute(word)
        self[word] = found
        self.size += len(word)
        return found
