"""Per-task memoization with bounded memory."""

from collections.abc import Callable, Hashable

_MAX_ENTRIES = 340_000
_MAX_KEY_LENGTH = 48


class MemoCache(dict):
    """A dict that computes values on a cache miss. It is cleared when full and does not cache long string keys."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= _MAX_ENTRIES:
            self.clear()
        if not isinstance(key, str) or len(key) <= _MAX_KEY_LENGTH:
            self[key] = value
        return value
