"""Words of many texts at once, as 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are handled together up to about so many bytes.
SLICE_BYTES = 1 << 18

_SPACES = b" \t\n\v\f\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.Generator(np.random.PCG64(20))
#: A number for each byte; white space counts as nothing.
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE[list(_SPACES)] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in groups of bounded size; null is empty."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if held and size + len(data) > SLICE_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


class Words:
    """The words of several texts: ``names`` (one fingerprint each, in order) and
    ``first``, where text ``i`` has the words from ``first[i]`` to ``first[i + 1]``.

    A word is a longest run of bytes other than ASCII white space.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b"\n".join([*texts, b""])
        self.data = joined.translate(_LOWER) if lower else joined
        data = np.frombuffer(self.data, np.uint8)
        value = _BYTE[data]
        inside = value > 0
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].astype(np.int8)))
        self.start, self.end = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.start, np.r_[0, ends])
        if len(self.start):
            lengths = np.diff(np.r_[self.start, len(data)])
            powers = np.ones(lengths.max(), np.uint64)
            powers[1:] = _STEP
            powers = np.cumprod(powers, dtype=np.uint64)
            at = np.arange(self.start[0], len(data)) - np.repeat(self.start, lengths)
            sums = np.add.reduceat(value[self.start[0]:] * powers[at], self.start - self.start[0])
            self.names = mix(sums + (self.end - self.start).astype(np.uint64))
        else:
            self.names = np.zeros(0, np.uint64)

    def windows(self, width: int, salt: int = 0) -> np.ndarray:
        """A fingerprint of the ``width`` words from each word on, over the ends of texts too."""
        out = np.full(max(0, len(self.names) - width + 1), width + salt, np.uint64)
        names = mix(self.names + np.uint64(salt)) if salt else self.names
        for k in range(width):
            out = out * _STEP + names[k:k + len(out)]
        return mix(out)
