"""Mining phrases: word sequences that stay together more often than their parts alone suggest.

Each task counts the three-word windows of its texts in automata, cut at common borders in the order of
the sequences. The automata of one range are united, and the counts of words, pairs and
triples are sums over ranges of windows that begin alike. A phrase is then scored from the counts of
its parts. Those parts lie in other ranges, so each range asks for the parts of all its phrases, once
each, and reads their counts from an automaton of the answers.

Words are runs of characters other than space and tab within pieces; ``.,;:!?`` and line ends separate
pieces. A-Z count as a-z. Texts without a language belong to the language ``und``.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.store import written
from licita.llm.transducer import CountTransducer, union
from licita.session import python_workers_import_package

WORDS_AT_ONCE = 600_000
# Text per range of sequences, and the share of texts from which the borders are taken.
RANGE_BYTES = 8 << 20
BORDER_SAMPLE = 0.01
BORDER_STEP = 100
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

# Lower-cases A-Z, and turns piece ends into line feeds and tabs into spaces.
FOLD = bytes(
    10 if b in PIECE_ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
PART = (
    "lang string, part int, labels binary, first array<int>, second array<int>, "
    "state array<int>, bounds array<int>, last array<int>, counts array<bigint>"
)
ARRAYS = ["first", "second", "state", "bounds", "last", "counts"]


def _windows(words: np.ndarray) -> np.ndarray:
    """Each word with the two after it, as rows; 0, which stands for a piece end, ends a window."""
    padded = np.concatenate([words, [0, 0]])
    rows = np.stack([padded[:-2], padded[1:-1], padded[2:]])
    rows[2][rows[1] == 0] = 0
    return rows[:, rows[0] > 0]


class WordIds(dict):
    """Numbers words as they come; 0 is a piece end and 1 the empty word between blanks."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


class ShardCounter:
    """Counts the windows of the texts it is given, for one language."""

    def __init__(self):
        self.ids = WordIds()
        self.found: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        words = text.encode().translate(FOLD).replace(b"\n", b" \n ").split(b" ")
        words.append(b"\n")
        found = np.fromiter(map(self.ids.__getitem__, words), dtype=np.int32, count=len(words))
        self.found.append(found[found != 1])
        self.size += len(self.found[-1])

    def transducer(self) -> CountTransducer:
        labels = sorted(self.ids.keys() - {b"\n"})
        place = np.zeros(len(self.ids), dtype=np.int64)
        place[[self.ids[w] for w in labels]] = np.arange(len(labels))
        return CountTransducer.of(labels, _windows(place[np.concatenate(self.found)]))


def range_borders(docs: DataFrame) -> list[tuple[str, bytes, bytes]]:
    """Where to cut the ordered sequences of all languages into ranges of about ``RANGE_BYTES`` of
    text: the language and first two words from which each range but the first runs. They only
    divide the work, so a sample of the texts is enough."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    ranges = -(-size // RANGE_BYTES)
    if ranges < 2:
        return []
    words = F.split(F.lower("text"), r"[\s.,;:!?]+")
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1, F.lit(BORDER_STEP)),
        lambda i: F.struct(F.get("words", i - 1).alias("one"), F.get("words", i).alias("two")),
    )
    sample = (
        docs.where("text is not null").sample(BORDER_SAMPLE, seed=1).select("lang", words.alias("words"))
        .where(F.size("words") > 1).select("lang", F.inline(pairs))
    )
    dealt = sample.repartitionByRange(ranges, "lang", "one", "two").select(
        F.spark_partition_id().alias("part"), F.struct("lang", "one", "two").alias("border")
    )
    borders = dealt.groupBy("part").agg(F.min("border").alias("border")).orderBy("border").collect()
    return [(b.border.lang, b.border.one.encode(), b.border.two.encode()) for b in borders[1:]]


def shard_transducers(docs: DataFrame, borders: list[tuple[str, bytes, bytes]]) -> DataFrame:
    """Automata of the windows of ``docs`` (``lang, text``), one row per task, language and range."""
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(borders)

    def rows(lang: str, shard: CountTransducer) -> Iterator[dict]:
        mine = [(i + 1, border) for i, border in enumerate(shared.value) if border[0] == lang]
        before = sum(border[0] < lang for border in shared.value)
        cuts = [(before, 0)] + [(i, shard.place(border[1:])) for i, border in mine]
        for (part, start), (_, stop) in zip(cuts, [*cuts[1:], (None, len(shard.first))]):
            if stop > start:
                cut = shard.part(start, stop)
                yield {"lang": lang, "part": part, "labels": b" ".join(cut.labels), **{a: getattr(cut, a) for a in ARRAYS}}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema()
        shards: dict[str, ShardCounter] = defaultdict(ShardCounter)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                shards[lang].add(text.as_py())
                if sum(shard.size for shard in shards.values()) >= WORDS_AT_ONCE:
                    largest = max(shards, key=lambda k: shards[k].size)
                    for row in rows(largest, shards.pop(largest).transducer()):
                        yield pa.RecordBatch.from_pylist([row], schema)
        for lang, shard in shards.items():
            for row in rows(lang, shard.transducer()):
                yield pa.RecordBatch.from_pylist([row], schema)

    return docs.select("lang", "text").mapInArrow(count, PART)


def _arrow_schema() -> pa.Schema:
    kinds = [pa.list_(pa.int64() if a == "counts" else pa.int32()) for a in ARRAYS]
    return pa.schema(
        [("lang", pa.string()), ("part", pa.int32()), ("labels", pa.binary()), *zip(ARRAYS, kinds)]
    )


def _transducer(table: pa.Table, row: int) -> CountTransducer:
    arrays = [table.column(a)[row].values.to_numpy().astype(np.int64) for a in ARRAYS]
    return CountTransducer(table.column("labels")[row].as_py().split(b" "), *arrays)


def sequence_counts(docs: DataFrame, least: int, longest: int = 3) -> DataFrame:
    """``lang, part, size, phrase, n``: how often each sequence of one to three words occurs within
    pieces, for those that occur ``least`` times; with ``size`` 0 the number of all words.

    A word whose sequences lie in several ranges has a row in each, to be added up.
    """

    def count(table: pa.Table) -> pa.Table:
        lang, part = table.column("lang")[0].as_py(), table.column("part")[0].as_py()
        whole = union([_transducer(table, i) for i in range(table.num_rows)])
        rows = [(0, "", int(whole.rows()[1].sum()))]
        for size in range(1, longest + 1):
            words, counts = whole.prefix_counts(size)
            keep = counts >= least
            if size == 1:  # the first and last word may go on in other ranges
                keep[[0, -1]] = True
            for *ids, n in zip(*words[:, keep].tolist(), counts[keep].tolist()):
                rows.append((size, b" ".join([whole.labels[i] for i in ids]).decode(), n))
        sizes, phrases, counts = zip(*rows)
        return pa.table(
            {"lang": pa.array([lang] * len(rows), pa.string()), "part": pa.array([part] * len(rows), pa.int32()),
             "size": pa.array(sizes, pa.int32()), "phrase": pa.array(phrases, pa.string()),
             "n": pa.array(counts, pa.int64())}
        )

    shards = shard_transducers(docs, range_borders(docs))
    return shards.groupBy("lang", "part").applyInArrow(
        count, "lang string, part int, size int, phrase string, n bigint"
    )


def _cuts(phrase: str) -> list[tuple[str, str]]:
    words = phrase.split(" ")
    return [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]


def _parts_transducer(parts: list[str], counts: list[int], asked: list[str]) -> np.ndarray:
    """The counts of the ``asked`` phrases, read from an automaton of ``parts`` and their counts."""
    split = [[w.encode() for w in p.split(" ")] for p in parts + asked]
    labels = [b"", *sorted({w for words in split for w in words})]
    place = {w: i for i, w in enumerate(labels)}
    rows = np.array([[*(place[w] for w in words), 0, 0][:3] for words in split], dtype=np.int64).T
    known = CountTransducer.of(labels, rows[:, : len(parts)], np.array(counts, dtype=np.int64))
    return known.lookup(rows[:, len(parts) :])


def scored_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of every sequence of two or three words in ``counts``:
    its count, those of both parts at its lowest-scoring cut, and ``1000000 * a * a / (l * r)``, rounded
    down. Equal cuts: the first."""
    phrases = counts.where("size > 1")
    words = F.split("phrase", " ")
    first, rest = F.slice(words, 1, F.col("size") - 1), F.slice(words, 2, F.col("size") - 1)
    ends = [F.slice(words, 1, 1), F.slice(words, F.col("size"), 1)]
    parts = F.transform(F.array(first, rest, *ends), lambda w: F.array_join(w, " "))
    asked = phrases.select("lang", "part", F.explode(parts).alias("phrase")).distinct()
    known = counts.where("size > 0").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    answers = asked.join(known, ["lang", "phrase"]).select(
        "lang", "part", F.lit(0).alias("size"), "phrase", "n"
    )

    def score(table: pa.Table) -> pa.Table:
        rows = table.select(["size", "phrase", "n"]).to_pylist()
        known = [r for r in rows if r["size"] == 0]
        phrases = [r for r in rows if r["size"] > 0]
        cuts = [_cuts(r["phrase"]) for r in phrases]
        asked = [part for c in cuts for cut in c for part in cut]
        found = iter(
            _parts_transducer([r["phrase"] for r in known], [r["n"] for r in known], asked).tolist()
        )
        for row, c in zip(phrases, cuts):
            sides = [(next(found), next(found)) for _ in c]
            scores = [1_000_000 * row["n"] * row["n"] // (left * right) for left, right in sides]
            row["score"] = min(scores)
            row["l"], row["r"] = sides[scores.index(row["score"])]
            row["a"], row["lang"] = row.pop("n"), table.column("lang")[0].as_py()
        return pa.Table.from_pylist(phrases, schema)

    schema = pa.schema(
        [("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32())]
        + [(c, pa.int64()) for c in ("a", "l", "r", "score")]
    )
    columns = ["lang", "part", "size", "phrase", "n"]
    return phrases.select(columns).union(answers.select(columns)).groupBy("lang", "part").applyInArrow(
        score, "lang string, phrase string, size int, a bigint, l bigint, r bigint, score bigint"
    )


def top_phrases(docs: DataFrame, least: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score`` by score, count
    and text. Phrases have two or three words and occur ``least`` times; those of which ``within`` per
    cent or more lie in one longer phrase are left out. ``n`` is the number of words of the language.

    Null texts count as empty; an empty table has no phrases.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    counts = written(sequence_counts(texts, least), "sequence-counts")
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, 2), F.slice(words, 2, 2))
    longer = (
        counts.where("size = 3").select("lang", "n", F.explode(inner).alias("words"))
        .groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("n").alias("most"))
    )
    kept = scored_phrases(counts).join(longer, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < within * F.col("a"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
