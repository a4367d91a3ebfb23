"""A wavelet matrix over token ids: compressed bit-planes that can be searched.

The first plane holds the highest bit of every token, in text order.  Before
each following plane the tokens are reordered, those with a 0 in the plane
before first.  With the number of ones up to every 512th place, counting bits
leads from a token's place in one plane to its place in the next, so tokens
can be read, counted and found without unpacking the planes.
"""

from __future__ import annotations

import numpy as np

STEP = 512
ONES = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


class WaveletMatrix:
    """Token access, counting and occurrence look-up on ``planes`` of packed bits."""

    def __init__(self, length: int, planes: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(plane, np.uint8) for plane in planes]
        self.before = []
        for plane in self.planes:
            ones = ONES[np.pad(plane, (0, -len(plane) % (STEP // 8)))].reshape(-1, STEP // 8).sum(1, dtype=np.int64)
            self.before.append(np.concatenate(([0], np.cumsum(ones))))
        self.zeros = [length - int(before[-1]) for before in self.before]

    @staticmethod
    def pack(tokens: np.ndarray) -> list[bytes]:
        """The bit-planes of ``tokens``, highest bit first."""
        bits = max(1, int(tokens.max(initial=0)).bit_length())
        tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for bit in reversed(range(bits)):
            ones = (tokens & (1 << bit)) != 0
            planes.append(np.packbits(ones).tobytes())
            tokens = np.concatenate((np.compress(~ones, tokens), np.compress(ones, tokens)))
        return planes

    def unpack(self) -> np.ndarray:
        """All tokens in order."""
        tokens = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, plane in reversed(list(enumerate(self.planes))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            tokens[self.zeros[level] :] |= 1 << (len(self.planes) - 1 - level)
            ordered = np.empty_like(tokens)
            ordered[np.flatnonzero(~ones)] = tokens[: self.zeros[level]]
            ordered[np.flatnonzero(ones)] = tokens[self.zeros[level] :]
            tokens = ordered
        return tokens

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        block, plane = place // STEP, self.planes[level]
        count = int(self.before[level][block]) + int(ONES[plane[block * STEP // 8 : place // 8]].sum())
        return count + (int(plane[place // 8]) >> (8 - place % 8)).bit_count() if place % 8 else count

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[place // 8]) >> (7 - place % 8) & 1
            ones = self._rank(level, place)
            place = self.zeros[level] + ones if one else place - ones
            token = token * 2 + one
        return token

    def _interval(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences before ``stop`` end up below the last plane."""
        low = 0
        for level in range(len(self.planes)):
            ones_low, ones_stop = self._rank(level, low), self._rank(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, stop = self.zeros[level] + ones_low, self.zeros[level] + ones_stop
            else:
                low, stop = low - ones_low, stop - ones_stop
        return low, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` stands before ``stop`` (by default, anywhere)."""
        if token < 0 or token >> len(self.planes) or not self.length:
            return 0
        low, high = self._interval(token, self.length if stop is None else stop)
        return high - low

    def find(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, counting from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        place = self._interval(token, 0)[0] + nth
        for level in reversed(range(len(self.planes))):
            one = place >= self.zeros[level]
            place = self._select(level, one, place - self.zeros[level] if one else place)
        return place

    def _select(self, level: int, one: bool, nth: int) -> int:
        """The place of the ``nth`` one (or zero) of a plane."""
        before = self.before[level]
        if not one:
            before = np.arange(len(before)) * STEP - before
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * STEP // 8 : (block + 1) * STEP // 8])
        return block * STEP + int(np.flatnonzero(bits == one)[nth - int(before[block])])
