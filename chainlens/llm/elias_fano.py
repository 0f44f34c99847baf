"""Compact n-gram levels: Elias-Fano sequences and a trie over them."""

from __future__ import annotations

import numpy as np

SUCCESSOR_BITS = 24
_BLOCK = 1 << 16  # values whose low bits are unpacked together; a multiple of eight
_SUCCESSOR = np.uint64((1 << SUCCESSOR_BITS) - 1)


def encode(values: np.ndarray) -> list[np.ndarray]:
    """A rising sequence as Elias-Fano code: [length, low bits], low bits, high bits in unary.

    It takes about two bits a value more than the logarithm of the mean gap.
    """
    count = len(values)
    top = int(values[-1]) if count else 0
    low = max(0, (top // max(1, count)).bit_length() - 1)
    high = (values >> np.uint64(low)).astype(np.int64) + np.arange(count)
    unary = np.zeros(int(high[-1]) + 1 if count else 0, bool)
    unary[high] = True
    steps = np.arange(low, dtype=np.uint64)
    rest = [np.packbits(((values[at:at + _BLOCK, None] >> steps) & np.uint64(1)).astype(bool))
            for at in range(0, count, _BLOCK)]
    return [np.array([count, low]), np.concatenate([np.empty(0, np.uint8), *rest]),
            np.packbits(unary)]


def decode(head: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    count, bits = head.tolist()
    values = (np.flatnonzero(np.unpackbits(high)) - np.arange(count)).astype(np.uint64)
    values <<= np.uint64(bits)
    for at in range(0, count, _BLOCK):
        part = values[at:at + _BLOCK]
        rest = np.unpackbits(low[at * bits // 8:], count=len(part) * bits).reshape(len(part), bits)
        for i in range(bits):
            part |= rest[:, i].astype(np.uint64) << np.uint64(i)
    return values


class Trie:
    """Contexts, pointers to the successors of each, and a value for every successor. These may have
    successors with values of their own, so that there is a level for three words.

    A key is a context above SUCCESSOR_BITS bits for the successor. All levels lie compressed in one
    byte string; a trie in use holds them unpacked, with eight bytes for each entry.
    """

    def __init__(self, buffer: bytes) -> None:
        sizes = np.frombuffer(buffer, np.int64, 17)
        ends = sizes.nbytes + np.cumsum(sizes)
        parts = [np.frombuffer(buffer, np.uint8, n, end - n)
                 for n, end in zip(sizes, ends, strict=True)]
        (self.contexts, self.pointers, self.successors, self.longer_pointers,
         self.longer_successors) = (decode(parts[i].view(np.int64), *parts[i + 1:i + 3])
                                    for i in range(0, 15, 3))
        self.values, self.longer_values = (
            raw.view(f"<u{len(raw) // len(of)}") if len(of) else raw for raw, of in
            zip(parts[15:], (self.successors, self.longer_successors), strict=True))

    @staticmethod
    def build(keys: np.ndarray, values: np.ndarray, longer: np.ndarray | None = None,
              longer_values: np.ndarray | None = None) -> bytes:
        """``keys``: sorted and distinct, as is ``longer``, whose contexts are places in ``keys``."""
        if longer is None:
            longer, longer_values = np.empty(0, np.uint64), np.empty(0, np.uint8)
        contexts, starts = np.unique(keys >> np.uint64(SUCCESSOR_BITS), return_index=True)
        place = np.repeat(np.arange(len(contexts), dtype=np.uint64),
                          np.diff(np.r_[starts, len(keys)]))
        # The place of its context in front makes the successors one rising sequence.
        successors = (place << np.uint64(SUCCESSOR_BITS)) | (keys & _SUCCESSOR)
        pointers = np.searchsorted(longer >> np.uint64(SUCCESSOR_BITS),
                                   np.arange(len(keys), dtype=np.uint64))
        parts = [*encode(contexts), *encode(starts.astype(np.uint64)), *encode(successors),
                 *encode(pointers.astype(np.uint64)), *encode(longer), values, longer_values]
        raw = [x.tobytes() for x in parts]
        return b"".join([np.array([len(x) for x in raw], np.int64).tobytes(), *raw])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys, -1 for those it doesn't have: find the context, then search its
        successors."""
        out = np.full(len(keys), -1)
        if len(self.successors):
            context = keys >> np.uint64(SUCCESSOR_BITS)
            place = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            known = np.flatnonzero(self.contexts[place] == context)
            out[known] = _search(self.pointers, self.successors, place[known], keys[known])
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys, 0 for those it doesn't have."""
        return self.value_at(self.places(keys))

    def value_at(self, places: np.ndarray) -> np.ndarray:
        return _values(self.values, places)

    def find_longer(self, places: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Values of the successors of keys at these places, 0 for those it doesn't have."""
        out = np.full(len(places), -1)
        known = np.flatnonzero(places >= 0)
        if len(self.longer_successors):
            out[known] = _search(self.longer_pointers, self.longer_successors, places[known],
                                 successors[known])
        return _values(self.longer_values, out)


def _search(pointers: np.ndarray, successors: np.ndarray, place: np.ndarray,
            keys: np.ndarray) -> np.ndarray:
    wanted = (place.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (keys & _SUCCESSOR)
    at = np.searchsorted(successors, wanted)
    ends = np.r_[pointers[1:], np.uint64(len(successors))][place].astype(np.int64)
    inside = np.flatnonzero(at < ends)
    inside = inside[successors[at[inside]] == wanted[inside]]
    out = np.full(len(keys), -1)
    out[inside] = at[inside]
    return out


def _values(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.zeros(len(places), values.dtype)
    known = places >= 0
    out[known] = values[places[known]]
    return out
