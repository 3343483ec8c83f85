"""What a Python worker keeps from one task to the next, and how it takes texts apart."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import chain
from types import ModuleType

KEPT = "commentpulse_kept"

#: A run of white space and the characters up to the next one.  White space is what
#: the vocabularies' split patterns take for it, which leaves out four separators
#: that Python counts in.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
WORD_END = re.compile(r"(?<=[\S\x1c-\x1f])(?=[^\S\x1c-\x1f])")

#: Characters of a long text that are cut into stretches at a time.
SECTION = 1 << 20

#: Marks that are a pre-token of their own when they end a word alone.
ENDINGS = frozenset(".,;:!?")


def per_worker(build: Callable) -> Callable:
    """``build`` called once per Python worker; later tasks with equal arguments get the same object.

    Functions of this package travel to the workers by value, so their module's
    variables are new in every task.  What is kept lives in a module of its own.
    """
    name = f"{build.__module__}.{build.__qualname__}"

    @wraps(build)
    def get(*args):
        kept = sys.modules.setdefault(KEPT, ModuleType(KEPT)).__dict__
        if name not in kept or kept[name][0] != args:
            kept.pop(name, None)
            kept[name] = args, build(*args)
        return kept[name][1]

    return get


class Remembered(dict):
    """Results of ``compute`` by text, forgotten all at once when their keys and values pass ``most`` bytes.

    ``cost`` is what one entry takes besides the characters of its key.
    """

    def __init__(self, compute: Callable, most: int, cost: Callable = lambda result: 150) -> None:
        super().__init__()
        self.compute = compute
        self.most = most
        self.cost = cost
        self.taken = 0

    def __missing__(self, text: str):
        result = self.compute(text)
        if len(text) < 100:
            self.taken += len(text) + self.cost(result)
            if self.taken > self.most:
                self.clear()
                self.taken = 0
            self[text] = result
        return result


def sections(text: str) -> Iterator[str]:
    start = 0
    while cut := WORD_END.search(text, start + SECTION):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def stretches(text: str) -> Iterator[str]:
    """``text`` cut wherever white space follows another character.

    Byte-level split patterns always cut there, so each stretch can be
    tokenized alone.
    """
    return chain.from_iterable(map(STRETCH.findall, sections(text)))


def ends_with_mark(stretch: str) -> bool:
    """Whether the last character is a pre-token of its own, after a letter or digit."""
    return len(stretch) > 1 and stretch[-1] in ENDINGS and stretch[-2].isalnum()
