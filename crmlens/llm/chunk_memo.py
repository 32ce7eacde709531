"""Memory of what was computed for the words of texts already seen.

Most words of a text occurred before, so looking them up is many times faster
than encoding them again.  Two generations bound the memory: when the young
one is full it becomes the old one, and what is still in use moves back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa


class Memo:
    """Results of ``solve`` (a list of keys -> a list of values), at most about 2 * ``limit``."""

    def __init__(self, solve: Callable[[list[str]], Iterable], limit: int = 200_000):
        self.solve, self.limit = solve, limit
        self.young: dict[str, object] = {}
        self.old: dict[str, object] = {}

    def ready(self, groups: list[list[str]]) -> Callable[[str], object]:
        """A function that gives the value of every key in ``groups``."""
        if len(self.young) > self.limit:
            self.young, self.old = {}, self.young
        new = []
        for key in set(chain.from_iterable(groups)).difference(self.young):
            if key in self.old:
                self.young[key] = self.old[key]
            else:
                new.append(key)
        if new:
            self.young.update(zip(new, self.solve(new), strict=True))
        return self.young.__getitem__


def text_lists(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column (null: empty) in lists of about ``size`` characters, each with its first row."""
    at, texts, total = 0, [], 0
    for i in range(0, len(column), 64):
        for text in column.slice(i, 64).to_pylist():
            texts.append(text or "")
            total += len(texts[-1])
            if total >= size:
                yield at, texts
                at, texts, total = at + len(texts), [], 0
    if texts:
        yield at, texts
