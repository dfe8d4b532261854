"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time with numpy.

Words are maximal runs of bytes other than the six ASCII white-space characters, with A-Z in
lower case. A text's shingles are its distinct sequences of `width` words; a text with fewer
words has one shingle, the whole sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes hashed at once; bounds the memory of a batch whatever the length of its texts.
_BLOCK = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of `data`, which is at most one block long."""
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _INVERSES[start]), start


def _long_text_words(data: bytes) -> np.ndarray:
    """Word hashes of one text of any length, cut into blocks at white space."""
    out, at = [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        if end < len(data):
            cut = max(data.rfind(c, at, end) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
            if cut < 0:  # one word longer than a block
                hits = [x for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r") if (x := data.find(c, end)) >= 0]
                end = min(hits, default=len(data))
                word = np.frombuffer(data[at:end], dtype=np.uint8)
                parts = [_word_hashes(word[i : i + _BLOCK])[0] for i in range(0, len(word), _BLOCK)]
                out.append(mix(np.array([sum(int(p[0]) * (2 * i + 3) for i, p in enumerate(parts)) % 2**64], np.uint64)))
                at = end
                continue
            end = cut + 1
        out.append(_word_hashes(np.frombuffer(data[at:end], dtype=np.uint8))[0])
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _shingled(words: np.ndarray, width: int) -> np.ndarray:
    if not len(words):
        return words
    n = min(width, len(words))
    value = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        value = mix(value + words[i : len(words) - n + 1 + i] * np.uint64(2 * i + 3))
    return np.unique(value + np.uint64(width - n))


def shingle_sets(texts: Iterable[str | None], width: int = 3) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; null counts as empty."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    out: list[np.ndarray] = []
    at = 0
    while at < len(encoded):
        size, end = 0, at
        while end < len(encoded) and size + len(encoded[end]) + 1 <= _BLOCK:
            size += len(encoded[end]) + 1
            end += 1
        if end == at:
            out.append(_shingled(_long_text_words(encoded[at]), width))
            at += 1
            continue
        hashes, start = _word_hashes(np.frombuffer(b"\n".join(encoded[at:end]), dtype=np.uint8))
        bounds = np.searchsorted(start, np.cumsum([0, *(len(x) + 1 for x in encoded[at:end])]))
        out += [_shingled(hashes[a:b], width) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        at = end
    return out
