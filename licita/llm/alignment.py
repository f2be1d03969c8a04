"""Aligning the tokens that two vocabularies give the same text.

Where a token of either side ends at the same byte, the text can be cut for both. The cuts are found
by divide and conquer: an interval is cut at the shared end nearest its middle, looked up by bisection
in the other side's ends, and both halves are treated likewise. An interval without a shared end
inside is a group: its tokens on one side correspond to those on the other. All intervals of a batch
of texts are halved together, level by level.

Two tokens are linked when their byte ranges overlap. How often a pair of ids is linked in the whole
corpus tells how well the two tokens match.
"""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from licita.llm.bpe import BYTE_SIGNS
from licita.llm.keyed_sums import entries_of, entry_lists, sums_per_row
from licita.llm.store import written
from licita.llm.token_counts import PreTokenSplitter
from licita.session import python_workers_import_package

CHARS_AT_ONCE = 600_000
REMEMBERED = 400_000
# Ends looked up one by one on each side of the middle before an interval is searched as a whole.
NEAR = 6
SPACE_SIGN = "▁"


def model_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a model file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceIds:
    """Token ids of texts that a vocabulary encodes piece by piece, remembered for common pieces.

    Subclasses say how a text splits into pieces, encode pieces, and list the ``bytes`` of each id.
    ``lossless`` vocabularies spell every text, so their ids need no comparison with it.
    """

    bytes: list[bytes]
    lossless = False

    def __init__(self):
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def encode(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        missing = [p for p in pieces if p not in self.known]
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        new = [p for p in missing if p not in self.older]
        for piece, ids in zip(new, self.encode(new) if new else []):
            same = self.lossless or b"".join([self.bytes[i] for i in ids]) == piece.encode()
            self.known[piece] = array("i", ids).tobytes() if same else None

    def ids(self, texts: list[str]) -> list[bytes | None]:
        """Each text's ids as 32-bit integers, or None where their bytes aren't those of the text."""
        split = [self.split(t) for t in texts]
        self._learn(set(chain.from_iterable(split)))
        found = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        return [None if not self.lossless and None in parts else b"".join(parts) for parts in found]


class ByteLevelTokens(PieceIds):
    """A byte-level vocabulary. Special tokens found in a text count as ordinary text."""

    def __init__(self, config: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.split = PreTokenSplitter(config).split_plain
        byte_of = {chr(BYTE_SIGNS.get(b, b)): b for b in range(256)}
        self.size = self.tokenizer.get_vocab_size()
        self.bytes = [b""] * self.size
        for entry, i in self.tokenizer.get_vocab().items():
            if all(c in byte_of for c in entry):
                self.bytes[i] = bytes(byte_of[c] for c in entry)
        self.lossless = {bytes([b]) for b in range(256)} <= set(self.bytes)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class PieceTokens(PieceIds):
    """A sentence-piece model that puts a space before each text. The texts given here have it.

    Where no entry of the model goes on after a space, words are encoded one by one.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        entries = [self.model.id_to_piece(i) for i in range(self.size)]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_SIGN, " ").encode()
            for i, p in enumerate(entries)
        ]
        self.space = self.model.piece_to_id(SPACE_SIGN)
        by_word = not any(SPACE_SIGN in p.lstrip(SPACE_SIGN) for p in entries)
        self.split = re.compile(" +[^ ]*").findall if by_word else lambda text: [text]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return [[self.space] if p == " " else ids for p, ids in zip(pieces, found)]


def _cuts(a_end: np.ndarray, b_end: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """For each interval ``lo[i]:hi[i]`` of a-tokens the one nearest its middle, but the last, that
    ends where a b-token ends; -1 if none does."""
    inner = hi - lo - 1
    middle = lo + (inner - 1) // 2
    found = np.full(len(lo), -1)
    pending = np.flatnonzero(inner > 0)
    for step in range(2 * NEAR):
        at = middle[pending] + (step // 2 + 1 if step % 2 else -(step // 2))
        inside = (at >= lo[pending]) & (at < hi[pending] - 1)
        which, at = pending[inside], at[inside]
        shared = b_end[np.searchsorted(b_end, a_end[at])] == a_end[at]
        found[which[shared]] = at[shared]
        pending = pending[(found[pending] < 0) & (inner[pending] > step + 1)]
        if not len(pending):
            return found
    for i in pending:
        ends = a_end[lo[i] : hi[i] - 1]
        shared = np.flatnonzero(b_end[np.searchsorted(b_end, ends)] == ends)
        if len(shared):
            found[i] = lo[i] + shared[np.argmin(np.abs(shared + lo[i] - middle[i]))]
    return found


def group_ends(a_end: np.ndarray, b_end: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The last a-token of every group, in order. ``a_end`` and ``b_end`` are the rising ends of the
    tokens of both sides; each interval ``lo[i]:hi[i]`` holds the a-tokens of one text."""
    lo, hi, leaves = lo[hi > lo], hi[hi > lo], []
    while len(lo):
        cut = _cuts(a_end, b_end, lo, hi)
        whole = cut < 0
        leaves.append(hi[whole] - 1)
        lo, hi, cut = lo[~whole], hi[~whole], cut[~whole]
        lo, hi = np.concatenate([lo, cut + 1]), np.concatenate([cut + 1, hi])
        order = np.argsort(lo, kind="stable")
        lo, hi = lo[order], hi[order]
    return np.sort(np.concatenate(leaves)) if leaves else np.zeros(0, dtype=np.int64)


class Aligner:
    """Token groups and linked id pairs of texts under two vocabularies."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(x) for x in side.bytes], dtype=np.int64) for side in (a, b)]
        # Each id as text with the sign that follows it: next id, other side, next group or nothing.
        signs = [b"%d%s" % (i, s) for i in range(max(a.size, b.size)) for s in (b",", b"|", b";", b"")]
        fixed = np.array(signs)
        self.signs = fixed.view(np.uint8).reshape(len(signs), fixed.itemsize)
        self.sign_sizes = np.array([len(s) for s in signs])

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both sides' ids per text; none for texts that are empty or that a side doesn't keep."""
        spaced = [" " + t if t else "" for t in texts]
        pairs = zip(self.a.ids(spaced), self.b.ids(spaced))
        return [(b"", b"") if a is None or b is None else (a, b) for a, b in pairs]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text the numbers of a-tokens, b-tokens, groups and links (a row each), and its groups as
        text; then the linked pairs of all texts, how often each occurs, and each text's number of them.

        A pair is the a-id times the size of the b-vocabulary plus the b-id."""
        ids = self.encode(texts)
        counts = np.array([[len(a), len(b)] for a, b in ids], dtype=np.int64).reshape(-1, 2).T // 4
        a, b = (
            np.frombuffer(b"".join(side), dtype=np.int32).astype(np.int64) for side in zip(*ids)
        )
        a_end, b_end = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last = np.cumsum(counts, axis=1)
        cuts = group_ends(a_end, b_end, last[0] - counts[0], last[0])
        b_cuts = np.searchsorted(b_end, a_end[cuts])
        groups = np.diff(np.searchsorted(cuts, last[0]), prepend=0)

        # Each byte at which a token ends closes a link: of the tokens that no earlier byte has ended.
        a_ends, b_ends = np.zeros((2, int(a_end[-1]) + 1 if len(a) else 1), dtype=bool)
        a_ends[a_end], b_ends[b_end] = True, True
        ends = np.flatnonzero(a_ends | b_ends)
        a_of, b_of = (np.cumsum(side)[ends] - side[ends] for side in (a_ends, b_ends))
        text_of = np.searchsorted(last[0], a_of, side="right")
        links = np.bincount(text_of, minlength=len(texts))
        span = self.a.size * self.b.size
        pairs, times = np.unique(text_of * span + a[a_of] * self.b.size + b[b_of], return_counts=True)
        return (
            np.vstack([counts, groups, links]),
            self._written(a, b, cuts, b_cuts, last.sum(axis=0), last[0]),
            pairs % span,
            times,
            np.bincount(pairs // span, minlength=len(texts)),
        )

    def _written(self, a, b, cuts, b_cuts, stops, a_last) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sign_a, sign_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        sign_a[cuts], sign_b[b_cuts] = 1, 2
        ends_text = np.isin(cuts, a_last - 1)
        sign_b[b_cuts[ends_text]] = 3
        b_before, a_before = np.concatenate([[0], b_cuts + 1]), np.concatenate([cuts + 1, [0]])
        places = np.empty(len(a) + len(b), dtype=np.int64)
        a_group, b_group = (np.cumsum(sign > 0) - (sign > 0) for sign in (sign_a, sign_b))
        places[np.arange(len(a)) + b_before[a_group]] = a * 4 + sign_a
        places[np.arange(len(b)) + a_before[b_group]] = b * 4 + sign_b
        signs = self.signs[places].reshape(-1)
        text = signs[signs > 0].tobytes().decode("ascii")
        ends = np.concatenate([[0], np.cumsum(self.sign_sizes[places])])[np.concatenate([[0], stops])]
        return [text[x:y] for x, y in zip(ends, ends[1:])]


def _parts(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``chars`` characters of text, one text at least."""
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_py() or "")
        if size >= chars:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def align_tokens(docs: DataFrame, config: str, model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, entries`` of every row: token numbers under the
    byte-level vocabulary ``config`` (of a space and the text) and the sentence-piece ``model`` (which
    adds that space), the groups as text such as ``a1,a2|b1;a3|b2,b3``, and how often each pair of
    ids is linked.

    Null and empty texts, and those of which either side's tokens don't spell the bytes, have no
    tokens: zeros, an empty text and no entries.
    """
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((config, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(shared.value[0]), PieceTokens(shared.value[1]))
        for batch in batches:
            for part in _parts(batch, CHARS_AT_ONCE):
                found = aligner.align([t or "" for t in part.column("text").to_pylist()])
                counts, groups, pairs, times, sizes = found
                columns = [part.column("doc_id"), *map(pa.array, counts), pa.array(groups, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, entry_lists(pa.array(pairs), times, sizes)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "entries"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "entries array<struct<key: bigint, times: int>>",
    )


def pair_counts(rows: DataFrame, b_size: int) -> DataFrame:
    """``key, links, best`` of every pair of linked ids: its links in the whole corpus, and 1 where no
    other a-id has more with the same b-id, else 0."""
    pairs = written(entries_of(rows).groupBy("key").agg(F.sum("times").alias("links")), "token-pairs")
    b_id = (F.col("key") % b_size).alias("b_id")
    # One row per id of the vocabulary at most.
    most = pairs.groupBy(b_id).agg(F.max("links").alias("most"))
    best = (F.col("links") == F.col("most")).cast("bigint").alias("best")
    return pairs.withColumn("b_id", b_id).join(F.broadcast(most), "b_id").select("key", "links", best)


def link_agreement(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` rows (with ``entries``) with ``n_best``, the links whose pair is linked most often
    among those of its b-id, and ``count_sum``, the corpus-wide links of each link's pair, summed."""
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned", "zstd")
    pairs = written(pair_counts(rows, b_size), "token-pair-counts")
    sums = sums_per_row(rows, pairs, "links", ["best", "links"])
    return rows.join(sums, "row", "left").select(
        *[c for c in aligned.columns if c != "entries"],
        F.coalesce("best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("count_sum"),
    )
