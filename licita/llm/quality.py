"""Text quality by distribution divergence.

Every text gets two histograms: the classes of its characters (small and capital letters, digits,
punctuation, symbols, ...) and the common words of several languages it uses. Each is compared
with the average histogram of ordinary texts of each language by Jensen-Shannon distance; a text
far from every language is rejected. Short texts give noisy histograms, so the accepted distance
follows from the spread of the distances of texts of similar length. The averages are taken twice,
the second time without the texts far from the first ones. A few counts (repeated lines and word windows, symbols) are
computed in the same pass and reject very short and very repetitive texts.

Two passes read whole texts. The first writes the histograms, from which averages and spreads are
taken; only these, of fixed size, are gathered.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.store import written
from licita.llm.words import SEPARATOR, word_hashes
from licita.session import python_workers_import_package

# Everyday function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it with as was on be at by this are from".split(),
    "de": "der die und in den von zu das mit sich auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au il avec".split(),
    "es": "de la que el en y los se del las un por con no una su para es al lo".split(),
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Accepted are distances up to so many deviations above the median, on a log scale: for character
# classes, which vary with the kind of text, and for common words.
DEVIATIONS = (4.0, 3.0)
# Distances close to 0 are far apart on that scale, so a deviation counts as this at most.
WIDEST_DEVIATION = 0.5
# A histogram of n words lies about 1/sqrt(n) from its source by chance; so many times that is
# always accepted.
CHANCE = (1.1, 1.7)
# Texts of similar length have the same place on this scale, two steps to a doubling. A place with
# fewer texts than ENOUGH_TEXTS borrows from its neighbours.
LENGTHS = 64
ENOUGH_TEXTS = 100
DISTANCE_STEPS = 1000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, " \
    "n_repeat_words bigint, base_failed boolean, class_distance double, " \
    "common_distance double, kept boolean"

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_HASHES = np.array([int(word_hashes(w.encode())[0]) for w in _WORDS], dtype=np.uint64)
_ORDER = np.argsort(_HASHES)
_SORTED = _HASHES[_ORDER]

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CLASS = np.full(256, 7, dtype=np.int64)  # other ASCII signs
_CLASS[list(range(97, 123))] = 0
_CLASS[list(range(65, 91))] = 1
_CLASS[list(range(48, 58))] = 2
_CLASS[SEPARATOR] = 3
_CLASS[list(b".,;:'\"-()")] = 4
_CLASS[list(b"!?")] = 5
_CLASS[_SYMBOLS] = 6
_CLASS[128:192] = 9  # continuation bytes, not counted
_CLASS[192:] = 8  # first byte of any character beyond ASCII
CLASSES = 9


def text_counts(text: bytes) -> tuple[list[int], np.ndarray]:
    """The counts named in ``COUNTS`` and the word hashes of one text."""
    data = np.frombuffer(text, dtype=np.uint8)
    words = word_hashes(text)
    n_symbols = int(_SYMBOLS[data].sum())
    word_chars = int((~SEPARATOR[data] & ((data & 0xC0) != 0x80)).sum())
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip(b" \t\x0b\x0c\r"):
            seen.add(line)
    in_repeat = 0
    if len(words) > 3:
        windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        hit = times[which] > 1
        covered = np.zeros(len(words), dtype=bool)
        for shift in range(3):
            covered[shift : shift + len(hit)] |= hit
        in_repeat = int(covered.sum())
    return [len(words), word_chars, n_symbols, repeated, in_repeat], words


def histograms(text: bytes, lower_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes, and of each common word (last: all other words)."""
    classes = np.bincount(_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=CLASSES + 1)
    classes = classes[:CLASSES].astype(float)
    at = np.minimum(np.searchsorted(_SORTED, lower_words), len(_SORTED) - 1)
    found = _SORTED[at] == lower_words
    common = np.bincount(_ORDER[at[found]], minlength=len(_WORDS) + 1).astype(float)
    common[-1] = len(lower_words) - found.sum()
    return classes / max(classes.sum(), 1), common / max(common.sum(), 1)


def jensen_shannon(p: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of ``p`` to each row of ``references``."""
    middle = (references + p) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(references > 0, references * np.log2(references / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def length_place(n_words: int) -> int:
    return min(int(2 * np.log2(max(n_words, 1))), LENGTHS - 1)


def accepted_distances(seen: np.ndarray) -> np.ndarray:
    """The accepted distance per kind of histogram and place of ``length_place``, for counts
    ``seen[kind, place, distance]``.

    The deviation is taken below the median, where poor texts do not widen it."""
    middles = np.log((np.arange(DISTANCE_STEPS + 1) + 0.5) / DISTANCE_STEPS)
    out = np.outer(CHANCE, 2.0 ** (-np.arange(LENGTHS) / 4))
    for kind, deviations in enumerate(DEVIATIONS):
        for place in range(LENGTHS):
            for reach in range(LENGTHS):
                near = seen[kind, max(place - reach, 0) : place + reach + 1].sum(axis=0)
                if near.sum() >= ENOUGH_TEXTS:
                    break
            if near.sum():
                share = np.cumsum(near) / near.sum()
                low, median = middles[np.searchsorted(share, [0.16, 0.5])]
                limit = np.exp(median + deviations * min(median - low, WIDEST_DEVIATION))
                out[kind, place] = max(out[kind, place], limit)
    return out


def base_failed(counts: Sequence[int]) -> bool:
    n_words, repeated = counts[0], counts[4]
    return n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


class References:
    """Average histograms per language and the accepted distances from the nearest."""

    def __init__(self, means: np.ndarray):
        self.classes, self.common = means[:, :CLASSES], means[:, CLASSES:]
        self.accepted = np.ones((len(DEVIATIONS), LENGTHS))

    def distances(self, both: np.ndarray) -> tuple[float, float]:
        return (
            float(jensen_shannon(both[:CLASSES], self.classes).min()),
            float(jensen_shannon(both[CLASSES:], self.common).min()),
        )

    def near(self, distances: Sequence[float], n_words: int) -> bool:
        return bool((np.array(distances) <= self.accepted[:, length_place(n_words)]).all())


def _ordinary_histograms(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang, n_words, both`` (the two histograms in one) of the texts in a language of
    ``COMMON_WORDS`` that are neither too short nor repetitive."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content, name in zip(_texts(batch, "text"), batch.column("lang").to_pylist()):
                if name not in COMMON_WORDS:
                    continue
                counts, _ = text_counts(content)
                if not base_failed(counts):
                    both = histograms(content, word_hashes(content, fold_case=True))
                    rows.append((name, counts[0], np.concatenate(both).astype(np.float32)))
            kinds = [pa.string(), pa.int64(), pa.list_(pa.float32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                names=["lang", "n_words", "both"],
            )

    return docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(
        found, "lang string, n_words bigint, both array<float>"
    )


def _averages(found: DataFrame, known: References | None) -> References | None:
    """The averages of the histograms near ``known`` (none: of all), if there are any."""
    languages = sorted(COMMON_WORDS)
    size = CLASSES + len(_WORDS) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {name: np.zeros(size + 1) for name in languages}
        for batch in batches:
            for name, n_words, both in zip(*[c.to_pylist() for c in batch.columns]):
                both = np.array(both)
                if known is None or known.near(known.distances(both), n_words):
                    total[name] += np.append(both, 1.0)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(total), "sums": [v.tolist() for v in total.values()]}
        )

    rows = (
        found.mapInArrow(sums, "lang string, sums array<double>")
        .groupBy("lang")
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(size + 1)]).alias("sums"))
        .collect()
    )
    totals = [np.array(row["sums"]) for row in sorted(rows, key=lambda r: r["lang"])]
    means = [t[:-1] / t[-1] for t in totals if t[-1] > 0]
    return References(np.array(means)) if means else None


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References | None:
    """What ``docs`` says about ordinary texts; none if it has no such text."""
    found = written(_ordinary_histograms(docs, text, lang), "histograms")
    references = None
    for _ in range(2):
        references = _averages(found, references)
        if references is None:
            return None
        references.accepted = accepted_distances(_distance_counts(found, references))
    return references


def _distance_counts(found: DataFrame, references: References) -> np.ndarray:
    """How many histograms of each kind and length lie at each distance."""
    shape = (len(DEVIATIONS), LENGTHS, DISTANCE_STEPS + 1)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for _, n_words, both in zip(*[c.to_pylist() for c in batch.columns]):
                for kind, distance in enumerate(references.distances(np.array(both))):
                    seen[kind, length_place(n_words), int(distance * DISTANCE_STEPS)] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen.ravel()[at])], names=["at", "n"])

    out = np.zeros(shape, dtype=np.int64)
    rows = found.mapInArrow(cells, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        out.flat[row["at"]] = row["n"]
    return out


def judge_texts(
    docs: DataFrame, keep: Sequence[str] | None = None, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with the counts and verdict of each text.

    ``kept`` is false for texts under 50 words, texts of which over half the words lie in
    repeated three-word windows, and texts whose histograms are far from every language. A null
    text counts as empty. Without any ordinary text to learn from, only the first two rules
    apply. Columns of ``docs`` named like a verdict column are replaced.
    """
    python_workers_import_package(docs.sparkSession)
    references = language_references(docs, text, lang)
    names = [part.split()[0] for part in VERDICTS.split(", ")]
    kept_columns = [c for c in (keep if keep is not None else docs.columns) if c not in names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept_columns], F.col(text).alias("_judged"))

    def verdict(content: bytes) -> tuple:
        counts, _ = text_counts(content)
        failed = base_failed(counts)
        distances, near = (None, None), True
        if references and counts[0] >= MIN_WORDS:
            both = np.concatenate(histograms(content, word_hashes(content, fold_case=True)))
            distances = references.distances(both)
            near = references.near(distances, counts[0])
        return (*counts, failed, *distances, not failed and near)

    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [verdict(content) for content in _texts(batch, "_judged")]
            columns = [batch.column(i) for i in range(len(kept_columns))]
            columns += [
                pa.array([r[i] for r in rows], type=kind) for i, kind in enumerate(types)
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_columns, *names])

    schema = source.select(*[F.col(f"`{c}`") for c in kept_columns]).schema
    for field in source.sparkSession.createDataFrame([], VERDICTS).schema:
        schema = schema.add(field)
    return source.mapInArrow(judge, schema)
