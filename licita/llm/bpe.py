"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Two encoders, both equal to the tokenizers library on every text:

* ``WordEncoder`` looks words up that it has met before. It applies where the vocabulary's
  normaliser and split pattern never look across a space.
* ``TreeEncoder`` adds tree concatenation for long texts: halves are cut down to leaves wherever
  the middle falls, the leaves are encoded independently in one batch, and neighbours are joined by
  encoding a window around the cut again. The window grows until its tokens agree with both
  sides; the rest of both sides then stands as it is.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from licita.session import python_workers_import_package

# Words an encoder remembers; encoding alone leaves a Python worker room for more.
REMEMBERED_WORDS = 150_000
REMEMBERED_WHEN_ENCODING = 500_000
LEAF_CHARS = 16_384
WINDOW_CHARS = 64
TEXTS_AT_ONCE = 256
# Byte-level vocabularies write each byte as a printable character: printable Latin-1 characters
# stand for themselves, the other bytes follow from U+0100 on in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _plain(config: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    In a text of Latin-1 characters nothing composes, so a lower-casing vocabulary sees just the
    lower-cased words between spaces; their ids are remembered. Other texts, texts that may hold
    a special token and other kinds of vocabulary go through the library whole.
    """

    def __init__(self, config: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        self.tokenizer = _plain(config)
        parts = json.loads(config)
        steps = (parts.get("normalizer") or {}).get("normalizers", [])
        split = json.dumps(parts.get("pre_tokenizer") or {})
        word_end = parts["model"].get("end_of_word_suffix")
        self.by_word = bool(word_end) and [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and (
            '"Removed"' in split and '"add_prefix_space": false' in split
        )
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        if self.by_word:
            # The same vocabulary for words of letters only, which the split pattern keeps whole.
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = CharDelimiterSplit(" ")
            vocabulary = parts["model"]["vocab"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
            self.signs = dict(zip(".,", self._whole([".", ","])))

    def _words(self, text: str) -> list[str] | None:
        """The lower-cased words between spaces, or None for a text that needs the library."""
        if not self.by_word:
            return None
        lower = text.lower()
        # A word that only lower-casing turns into a special token isn't one.
        if any(token in lower for token in self.special):
            return None
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return lower.replace("\n", " ").split(" ")

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(f.ids, dtype="<u4").tobytes() for f in found]

    def _of_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters only: encoded in one go and cut where a token ends a word."""
        line = " ".join(
            [w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_SIGNS) for w in words]
        )
        found = self.letters.encode_batch_fast([line], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        every = ids.tobytes()
        return [every[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {"": b""}
        letters, ended, rest = set(), [], []
        for word in words - self.known.keys():
            if word in self.older:
                self.known[word] = self.older[word]
            elif word.isalpha():
                letters.add(word)
            elif word[-1] in ".," and word[:-1].isalpha():
                ended.append(word)
                letters.add(word[:-1])
            else:
                rest.append(word)
        plain = list(letters - self.known.keys())
        self.known.update(zip(plain, self._of_letters(plain)))
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.signs[word[-1]]
        self.known.update(zip(rest, self._whole(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(t) for t in texts]
        self._learn(set().union(*(s for s in split if s)))
        whole = iter(self._whole([t for t, s in zip(texts, split) if s is None]))
        return [
            next(whole) if words is None else b"".join(map(self.known.__getitem__, words))
            for words in split
        ]


def _begins(text: str, at: int) -> bool:
    """Whether normalisation keeps the character at ``at`` apart from those before it."""
    char = text[at]
    return char.isascii() or not (
        unicodedata.category(char).startswith("M") or "\u1160" <= char <= "\u11ff"
    )


class _Span:
    """The tokens of ``text[start:end]`` encoded on its own, with the place each begins."""

    def __init__(self, start: int, end: int, ids: np.ndarray, at: np.ndarray, opens: np.ndarray):
        self.start, self.end, self.ids, self.at, self.opens = start, end, ids, at, opens


def _span(found, start: int, end: int) -> _Span:
    words = np.array([-1 if w is None else w for w in found.word_ids], dtype=np.int64)
    opens = np.ones(len(words), dtype=bool)
    opens[1:] = (words[1:] != words[:-1]) | (words[1:] < 0)
    at = np.array([o[0] for o in found.offsets], dtype=np.int64) + start
    return _Span(start, end, np.array(found.ids, dtype="<u4"), at, opens)


class TreeEncoder:
    """Token ids of texts, with texts above ``leaf_chars`` joined from encoded halves."""

    def __init__(self, config: str, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        self.short = WordEncoder(config, REMEMBERED_WHEN_ENCODING)
        self.tokenizer = self.short.tokenizer
        self.leaf_chars, self.window_chars = leaf_chars, window_chars
        # Text this far from a cut is split as it would be without the cut.
        self.margin = max([len(t) for t in self.short.special] + [3]) + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        long = [i for i, t in enumerate(texts) if len(t) > self.leaf_chars]
        leaves = [(i, a, b) for i in long for a, b in self._halves(0, len(texts[i]))]
        found = self.tokenizer.encode_batch(
            [texts[i][a:b] for i, a, b in leaves], add_special_tokens=False
        )
        spans: dict[int, list[_Span]] = {i: [] for i in long}
        for (i, a, b), tokens in zip(leaves, found):
            spans[i].append(_span(tokens, a, b))
        short = iter(self.short.encode([t for t in texts if len(t) <= self.leaf_chars]))
        return [
            self._joined(texts[i], spans[i]).tobytes() if i in spans else next(short)
            for i in range(len(texts))
        ]

    def _halves(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        if end - start <= self.leaf_chars:
            yield start, end
        else:
            middle = (start + end) // 2
            yield from self._halves(start, middle)
            yield from self._halves(middle, end)

    def _joined(self, text: str, spans: list[_Span]) -> np.ndarray:
        while len(spans) > 1:
            pairs = [spans[i : i + 2] for i in range(0, len(spans), 2)]
            spans = [self._join(text, *p) if len(p) == 2 else p[0] for p in pairs]
        return spans[0].ids

    def _join(self, text: str, left: _Span, right: _Span) -> _Span:
        """The tokens of both spans' text together."""
        cut, width = left.end, self.window_chars
        while True:
            first = self._first(text, left, cut - max(width, self.margin))
            begin = left.at[first] if first else left.start
            end = min(cut + width, right.end)
            whole = first == 0 and end == right.end
            window = _span(
                self.tokenizer.encode(text[begin:end], add_special_tokens=False), int(begin), end
            )
            agrees = first == 0 or (len(window.ids) > 0 and window.ids[0] == left.ids[first])
            ours, theirs = self._meeting(text, window, right, end)
            if whole or (agrees and ours is not None):
                if whole:
                    first, ours, theirs = 0, len(window.ids), len(right.ids)
                parts = [
                    (left, slice(0, first)), (window, slice(0, ours)), (right, slice(theirs, None))
                ]
                return _Span(
                    left.start,
                    right.end,
                    *[np.concatenate([getattr(s, k)[cut_] for s, cut_ in parts]) for k in ("ids", "at", "opens")],
                )
            width *= 4

    @staticmethod
    def _first(text: str, left: _Span, latest: int) -> int:
        """The last token of ``left`` that opens a word and begins by ``latest``; 0 if none."""
        upto = int(np.searchsorted(left.at, latest, side="right"))
        for i in np.flatnonzero(left.opens[:upto])[::-1]:
            if _begins(text, left.at[i]):
                return int(i)
        return 0

    def _meeting(
        self, text: str, window: _Span, right: _Span, end: int
    ) -> tuple[int | None, int | None]:
        """Where the window and ``right`` open a word at the same place with the same token, far
        enough from the window's end: the token's number in each."""
        safe = end - self.margin
        ours = np.flatnonzero(window.opens & (window.at > right.start) & (window.at <= safe))
        stop = int(np.searchsorted(right.at, safe, side="right"))
        theirs = np.flatnonzero(right.opens[:stop])
        _, i, j = np.intersect1d(window.at[ours], right.at[theirs], return_indices=True)
        for a, b in zip(ours[i], theirs[j]):
            if window.ids[a] == right.ids[b] and _begins(text, window.at[a]):
                return int(a), int(b)
        return None, None


@lru_cache(maxsize=2)
def shared_encoder(kind: type, config: str):
    """One encoder per Python worker, so that tasks share the words it remembers. Spark runs a
    task per core, so the library starts no threads of its own unless told to."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kind(config)


def encode_and_decode(docs: DataFrame, config: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every text: its token ids and the text they decode to. A null
    text counts as empty."""
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(config)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(TreeEncoder, shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ids = [np.frombuffer(i, dtype="<i4") for i in found]
                decoded = [
                    encoder.tokenizer.decode(i.tolist(), skip_special_tokens=False) for i in ids
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        both, "doc_id bigint, ids array<int>, decoded string"
    )


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of rows with ``doc_id, ids, decoded``;
    ids are digested as decimals joined by one space."""
    decimals = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimals, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
