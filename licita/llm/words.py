"""Words of a text as 64-bit hashes, computed over its UTF-8 bytes with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Its hash is a polynomial in its bytes modulo 2**64, read off prefix sums, so the cost is
a few array operations per text and not one call per word.
"""

import numpy as np
import xxhash

PIECE = 1 << 18
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240607)
_BASE = int(_random.integers(1 << 62)) * 8 + 3
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE, np.uint64(base % (1 << 64)))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over the whole 64-bit word."""
    values = (values ^ (values >> _SHIFT)) * _MIX_1
    values = (values ^ (values >> _SHIFT)) * _MIX_2
    return values ^ (values >> _SHIFT)


def _piece_hashes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SEPARATOR[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * _POWERS[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts])


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word of ``text`` in order; ``fold_case`` reads A-Z as a-z.

    Works through the text in pieces that end between words, so memory beyond the result stays
    fixed; a single word as long as a piece is hashed on its own.
    """
    table = _FOLDED if fold_case else _BYTES
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < PIECE:
        return _piece_hashes(data, table) if len(data) else np.zeros(0, dtype=np.uint64)
    out, at = [], 0
    while at < len(data):
        piece = data[at : at + PIECE - 1]
        if at + len(piece) < len(data):
            gaps = np.flatnonzero(SEPARATOR[piece])
            if len(gaps):
                piece = piece[: gaps[-1] + 1]
            else:
                end = at + len(piece)
                while end < len(data) and not SEPARATOR[data[end]]:
                    end += 1
                word = text[at:end].lower() if fold_case else text[at:end]
                out.append(np.array([xxhash.xxh3_64_intdigest(word)], dtype=np.uint64))
                at = end
                continue
        out.append(_piece_hashes(piece, table))
        at += len(piece)
    return np.concatenate(out)


def word_endings(text: bytes) -> np.ndarray:
    """For each word its last byte times 256 plus the byte before it (0 if none), with A-Z read
    as a-z."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SEPARATOR[data]
    last = np.flatnonzero(inside[:-1] & ~inside[1:])
    before = np.where((last > 0) & inside[last - 1], data[last - 1], 0)
    return data[last].astype(np.int64) * 256 + before
