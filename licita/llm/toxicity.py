"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on the word beginnings typical of toxic text and one
on those of ordinary text. Each word is compressed with both; the bytes the toxic dictionary saves
over the ordinary one say how much closer it is to toxic text. A text is cut into windows of words
and counts by the window on which most bytes are saved, against a threshold calibrated on labelled
texts that did not go into the dictionaries. Windows keep a long text from gathering enough chance
matches, and a toxic passage in it from being averaged away.

A word is compressed as the list of its beginnings, each written as eight bytes of a hash. So a
match covers whole beginnings, never letters that two words happen to share.

Labels are learned from at most ``TOXIC_TEXTS`` and ``ORDINARY_TEXTS`` labelled texts, gathered on
the driver. Scoring covers every whole text.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.session import python_workers_import_package

TOXIC_TEXTS = 2000
ORDINARY_TEXTS = 4000
WINDOW_WORDS = 300
SHORTEST_STEM, LONGEST_STEM = 3, 8
# A beginning is typical of toxic text if it is this many times as frequent there, in this share of
# toxic texts and after this many different words (copies of one text repeat the word before).
MIN_RATIO, MIN_SHARE, MIN_CONTEXTS = 15, 0.01, 5
ORDINARY_STEMS = 2000
REMEMBERED_WORDS = 150_000

# A word's first letters: it has no longer beginning.
_WORD = re.compile(r"([^\W\d_]{3,8})[^\W\d_]*")
# Matches begin 16 bytes before the end of the data at the latest, so data is padded by as much.
_PADDING = bytes(16)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _stems(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)]


def _coded(stems: Sequence[str]) -> bytes:
    return b"".join([xxhash.xxh64_digest(s) for s in stems]) + _PADDING


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=64,
        dict_size=len(dictionary),
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=parameters)


class ToxicityModel:
    """Two dictionaries and the calibrated threshold; scores texts from 0 to 1."""

    def __init__(self, toxic: Sequence[str], ordinary: Sequence[str]):
        self.contents = [_coded(toxic), _coded(ordinary)]
        self.threshold = 0.0
        self._ready()

    def _ready(self) -> None:
        self.compress = [_compressor(content).compress for content in self.contents]
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"contents": self.contents, "threshold": self.threshold}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._ready()

    def saved(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on a word over the ordinary one, if any."""
        code = _coded(_stems(word))
        toxic, ordinary = (len(compress(code)) for compress in self.compress)
        return max(0, ordinary - toxic)

    def distance(self, text: str | None) -> int:
        """The most bytes saved on ``WINDOW_WORDS`` words in a row; 0 for a text without words."""
        words = _words(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.saved(word)
        saved = np.array([self.known[w] for w in words], dtype=np.int64)
        at = np.flatnonzero(saved)
        if not len(at):
            return 0
        sums = np.concatenate([[0], np.cumsum(saved[at])])
        return int((sums[np.searchsorted(at, at + WINDOW_WORDS)] - sums[:-1]).max())

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp((self.threshold - self.distance(text)) / 4)))


def _typical_stems(texts: list[tuple[list[str], bool]]) -> tuple[list[str], list[str]]:
    """The shortest word beginnings typical of toxic texts, and the most frequent others."""
    uses = {True: Counter(), False: Counter()}
    toxic_texts = Counter()
    sizes = Counter(toxic for _, toxic in texts)
    for words, toxic in texts:
        found = [s for w in set(words) for s in _stems(w)]
        uses[toxic].update(found)
        if toxic:
            toxic_texts.update(set(found))
    frequent = {
        s
        for s, n in uses[True].items()
        if toxic_texts[s] >= MIN_SHARE * sizes[True]
        and n / sizes[True] > MIN_RATIO * (uses[False][s] + 0.5) / max(sizes[False], 1)
    }
    contexts: dict[str, set] = {s: set() for s in frequent}
    for words, toxic in texts:
        if toxic:
            for before, word in zip(["", *words], words):
                for stem in _stems(word):
                    if stem in frequent:
                        contexts[stem].add(before)
    typical = {s for s in frequent if len(contexts[s]) >= MIN_CONTEXTS}
    shortest = sorted(s for s in typical if not typical.intersection(_stems(s)[:-1]))
    begins = {s[:n] for s in shortest for n in range(SHORTEST_STEM, len(s) + 1)}
    ordinary = [s for s, _ in uses[False].most_common(ORDINARY_STEMS) if s not in begins]
    return shortest, ordinary


def train(texts: list[tuple[str | None, bool]]) -> ToxicityModel:
    """A model from labelled texts (text, toxic): two thirds train the dictionaries, the rest
    sets the threshold. Without toxic texts, or without any beginning typical of them, every text
    scores below one half."""
    learn = [(_words(t), bool(toxic)) for i, (t, toxic) in enumerate(texts) if i % 3]
    check = [t for i, t in enumerate(texts) if i % 3 == 0]
    toxic, ordinary = _typical_stems(learn)
    model = ToxicityModel(toxic, ordinary)
    distances = np.array([model.distance(text) for text, _ in check], dtype=np.int64)
    wanted = np.array([bool(toxic) for _, toxic in check], dtype=bool)
    cuts = np.arange(1, distances.max(initial=0) + 2)
    wrong = np.array([((distances >= cut) != wanted).sum() for cut in cuts])
    best = cuts[wrong == wrong.min()]
    model.threshold = float(best[0] + best[-1]) / 2 - 0.25
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str | None, bool]]:
    """At most ``TOXIC_TEXTS`` and ``ORDINARY_TEXTS`` different labelled texts, those with the
    smallest hashes, in the order of the hash.

    ``docs`` has ``doc_id, text`` and ``labels`` ``doc_id, toxic`` (1 or 0; rows with null are left
    out). A text is chosen by its hash alone; only chosen texts are read for more."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    texts = (
        hashed.select("doc_id", "text_hash")
        .join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    chosen = {
        (row["doc_id"], row["text_hash"]): row["toxic"] == 1
        for toxic, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS))
        for row in texts.where(F.col("toxic") == toxic).orderBy("text_hash").limit(most).collect()
    }
    if not chosen:
        return []
    wanted = docs.sparkSession.createDataFrame(list(chosen), "doc_id bigint, text_hash bigint")
    found = hashed.join(F.broadcast(wanted), ["doc_id", "text_hash"]).dropDuplicates(["text_hash"])
    rows = sorted(found.collect(), key=lambda r: r["text_hash"])
    return [(r["text"], chosen[r["doc_id"], r["text_hash"]]) for r in rows]


def score_texts(docs: DataFrame, model: ToxicityModel, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the ``toxicity`` of each ``text``, 0 to 1. A null text
    counts as empty."""
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in keep if c.lower() not in ("toxicity", "_scored")]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").alias("_scored"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t.as_py()) for t in batch.column("_scored")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.float64())], names=[*keep, "toxicity"]
            )

    return source.mapInArrow(scores, source.drop("_scored").schema.add("toxicity", "double"))
