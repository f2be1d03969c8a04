"""Near-duplicate texts by MinHash with odd sketches.

Two texts are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold; linked texts form groups through any chain of links. Steps:

1. Every text becomes a fingerprint: an identity of its shingle set, MinHash samples in bands,
   and an odd sketch. For the sketch the range of hash values is cut into bins, the smallest
   shingle of each bin is a sample, and each sample flips one bit of a bitmap. The number of
   differing bits of two sketches estimates how many samples differ, precisely where similarity
   is high.
2. Texts with the same set form one class; only one fingerprint per class goes on.
3. Classes that agree in a whole band share a bucket. Members are compared with two central
   classes per bucket, never all with all. A class is central if its buckets are full: in a large
   group of near copies that is the text with the fewest changes, to which nearly all others that
   have any link are linked. The buckets of such a group share this center. The sketches drop
   dissimilar pairs inside the join and the rest are confirmed on their full shingle sets.
4. Links join classes into components. Where the classes around a center are still in several,
   every one outside the largest is compared with those of the others, so no link that could join
   two components is left out. In a large group, most of these pairs are ruled out by how each
   class differs from the center: differences that no other class has set any two of them apart
   (see ``_differences``).

With 30 bands of 5 samples a pair at the threshold of 0.8 shares no band with probability 7e-6.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.llm.components import connected_components
from licita.llm.store import written
from licita.llm.words import mixed, word_hashes
from licita.session import python_workers_import_package

BANDS, ROWS = 30, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 2048
BITMAP_BITS = 24
REMEMBERED_TEXTS = 100_000
SKETCH_ERRORS = 4.5

_random = np.random.default_rng(8)
_TIMES = _random.integers(1 << 31, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)
_BAND_TIMES = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 4096


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``shingle_words`` words (A-Z read as a-z).
    A text with fewer words has its whole word sequence as its only shingle; without words the
    set is empty."""
    words = word_hashes(text, fold_case=True)
    if not len(words):
        return words
    width = min(shingle_words, len(words))
    out = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        out = out * _STEP + words[i : len(words) - width + 1 + i]
    return np.unique(mixed(out + np.uint64(width)))


def set_identity(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def fingerprint(shingles: np.ndarray) -> tuple[int, list[int], list[int]]:
    """Identity of the set, band keys and odd sketch, as signed 64-bit integers."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    samples = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), _PIECE):
        values = short[None, i : i + _PIECE] * _TIMES[:, None] + _PLUS[:, None]
        np.minimum(samples, values.min(axis=1), out=samples)
    samples = samples.astype(np.uint64)
    bands = mixed((samples.reshape(BANDS, ROWS) * _BAND_TIMES).sum(axis=1, dtype=np.uint64))
    bins = shingles // np.uint64((1 << 64) // SKETCH_BITS)
    smallest = shingles[np.concatenate([[True], bins[1:] != bins[:-1]])]
    bits = (mixed(smallest) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(bits, minlength=SKETCH_BITS) & 1
    sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
    return set_identity(shingles), bands.view(np.int64).tolist(), sketch.tolist()


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, shingle_class, bands, sketch`` per text; the last three
    are null for texts without words."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for value in batch.column("text").cast(pa.large_binary()):
                shingles = shingle_set(value.as_py() or b"", shingle_words)
                sizes.append(len(shingles))
                found.append(fingerprint(shingles) if len(shingles) else (None, None, None))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array([f[0] for f in found], pa.int64()),
                    pa.array([f[1] for f in found], longs),
                    pa.array([f[2] for f in found], longs),
                ],
                names=["doc_id", "text_hash", "n_shingles", "shingle_class", "bands", "sketch"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        prints,
        "doc_id bigint, text_hash bigint, n_shingles bigint, shingle_class bigint, "
        "bands array<bigint>, sketch array<bigint>",
    )


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of 2**24 bits with the bit of every ``text_hash`` set. Its size is fixed; with
    very many hashes it lets more texts through, which the join after it sorts out."""
    bit = F.shiftrightunsigned("text_hash", 64 - BITMAP_BITS)
    rows = (
        hashes.groupBy(F.shiftright(bit, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(text_hash, {64 - BITMAP_BITS}) & 63))")).alias("bits"))
        .collect()
    )
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    out[[r["at"] for r in rows]] = [r["bits"] for r in rows]
    return out


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``shingle_class, shingles`` of the ``wanted`` classes (``shingle_class, text_hash``).

    The texts are read again and only those a fixed-size bitmap points to are worked on, so
    whole texts are never shuffled; each task handles a repeated text once."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            hashes = batch.column("text_hash").to_numpy()
            bits = hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            words = bitmap.value.view(np.uint64)[bits >> np.uint64(6)]
            classes, rows = [], []
            for i in np.flatnonzero((words >> (bits & np.uint64(63))) & np.uint64(1)).tolist():
                if int(hashes[i]) in done:
                    continue
                if len(done) >= REMEMBERED_TEXTS:
                    done.clear()
                done.add(int(hashes[i]))
                text = batch.column("text")[i].as_py()
                shingles = shingle_set((text or "").encode(), shingle_words)
                classes.append(set_identity(shingles))
                rows.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes, pa.int64()), pa.array(rows, pa.list_(pa.int64()))],
                names=["shingle_class", "shingles"],
            )

    return (
        docs.select(F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(sets, "shingle_class bigint, shingles array<bigint>")
        .join(wanted.select("shingle_class"), "shingle_class")
        .dropDuplicates(["shingle_class"])
    )


def _sketch_limit(sizes: Column, similarity: float) -> Column:
    """The most differing sketch bits expected of two sets with ``sizes`` shingles together and
    just the wanted similarity, plus ``SKETCH_ERRORS`` standard deviations.

    The sets' union fills some of the bins. A bin whose smallest shingle is in one set only
    flips a bit for it, and another where the other set has something in that bin; bits flipped
    twice are lost. Small sets differ in few bins, of which any may flip two bits: the last term
    leaves room for that."""
    union = sizes / (1 + similarity)
    filled = 1 - F.exp(-union / SKETCH_BITS)
    flips = 2 - F.exp(-sizes / (2 * SKETCH_BITS))
    mean = SKETCH_BITS * filled * (1 - similarity) * flips
    spread = (SKETCH_BITS * similarity * (1 - similarity)) ** 0.5 * filled * flips
    most = mean + SKETCH_ERRORS * spread
    left = F.exp(-2 * most / SKETCH_BITS)
    lost = SKETCH_BITS / 4 * (1 - left * left) - most * left * left
    return SKETCH_BITS / 2 * (1 - left) + SKETCH_ERRORS * F.sqrt(F.greatest(lost, F.lit(1.0)))


def _close(a: str, b: str, percent: int) -> Column:
    """Whether sizes and odd sketches of two rows leave room for the wanted similarity."""
    differing = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        one, other = F.col(f"{a}.sketch")[i], F.col(f"{b}.sketch")[i]
        differing = differing + F.bit_count(one.bitwiseXOR(other))
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (
        (n_a * 100 >= n_b * percent)
        & (n_b * 100 >= n_a * percent)
        & (differing <= _sketch_limit(n_a + n_b, percent / 100))
    )


def _sets_of(used: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``shingle_class, shingles`` of the classes in ``used``, which may repeat them."""
    wanted = written(
        classes.join(used.distinct(), "shingle_class").select("shingle_class", "text_hash"),
        "wanted-classes",
    )
    return written(_shingle_sets(docs, wanted, shingle_words), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes that are similar enough on their full shingle sets."""
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    total = F.size("x.shingles") + F.size("y.shingles") - shared
    return (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.shingle_class"))
        .join(sets.alias("y"), F.col("b") == F.col("y.shingle_class"))
        .where(shared * 100 >= total * percent)
        .select("a", "b")
    )


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``center, shingle_class, differing, common`` for each ``center, shingle_class`` of
    ``members``: how many shingles are in only one of the two sets, and how many of those
    differences another member with the same center has too."""
    apart = written(
        members.select("center", "shingle_class")
        .join(sets, "shingle_class")
        .join(sets.select(F.col("shingle_class").alias("center"), F.col("shingles").alias("others")), "center")
        .select(
            "center",
            "shingle_class",
            F.concat(
                F.array_except("shingles", "others"), F.array_except("others", "shingles")
            ).alias("apart"),
        ),
        "differences",
    )
    alone = (
        apart.select("center", "shingle_class", F.explode("apart").alias("shingle"))
        .groupBy("center", "shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("shingle_class").alias("shingle_class"))
        .where("n = 1")
        .groupBy("center", "shingle_class")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    differing = F.size("apart")
    return apart.join(alone, ["center", "shingle_class"], "left").select(
        "center",
        "shingle_class",
        differing.alias("differing"),
        (differing - F.coalesce("alone", F.lit(0))).alias("common"),
    )


def _can_agree(a: str, b: str, percent: int) -> Column:
    """Whether two members with the same center can be similar enough: of their differences from
    it they share at most the smaller ``common``, and all others lie between the two."""
    least = (
        F.col(f"{a}.differing")
        + F.col(f"{b}.differing")
        - 2 * F.least(f"{a}.common", f"{b}.common")
    )
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return least * (100 + percent) <= both * (100 - percent)


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _with_centers(members: DataFrame) -> DataFrame:
    """``members`` (``bucket, shingle_class, members``) with two classes to compare each with:
    ``own_center``, the most central member of the bucket, and ``center``, the most central class
    that any member of the bucket shares some bucket with."""
    weights = members.groupBy("shingle_class").agg(F.sum("members").alias("weight"))
    central = F.max(F.struct("weight", "shingle_class"))
    own = members.join(weights, "shingle_class").groupBy("bucket").agg(central.alias("own"))
    members = written(members.join(own, "bucket").select("bucket", "shingle_class", "own"), "own-centers")
    met = members.groupBy("shingle_class").agg(F.max("own").alias("met"))
    centers = members.join(met, "shingle_class").groupBy("bucket").agg(F.max("met").alias("met"))
    return written(
        members.join(centers, "bucket").select(
            "bucket",
            "shingle_class",
            F.col("met.shingle_class").alias("center"),
            F.col("own.shingle_class").alias("own_center"),
        ),
        "centers",
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, group_key`` for every row of ``docs``
    (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` in the row's group of linked texts and ``kept``
    tells whether it is the row's own. Texts without words (and null texts) are linked with
    nothing; their ``group_key``, otherwise shared by a group's rows, is null. Rows without a ``doc_id`` take part and never name a group that has another one.
    """
    python_workers_import_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    prints = written(_fingerprints(docs, shingle_words), "fingerprints")
    classes = written(
        prints.where("shingle_class is not null")
        .drop("doc_id")
        .dropDuplicates(["shingle_class"]),
        "shingle-classes",
    )
    narrow = classes.select("shingle_class", "n_shingles", "sketch")

    buckets = classes.select("shingle_class", F.explode("bands").alias("bucket"))
    full = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = _with_centers(written(buckets.join(full, "bucket"), "bucket-members"))
    to_hubs = (
        members.select("shingle_class", F.explode(F.array("center", "own_center")).alias("hub"))
        .where("shingle_class <> hub")
        .select(*_pair("shingle_class", "hub"))
        .distinct()
        .join(narrow.alias("x"), F.col("a") == F.col("x.shingle_class"))
        .join(narrow.alias("y"), F.col("b") == F.col("y.shingle_class"))
        .where(_close("x", "y", percent))
    )
    to_hubs = written(to_hubs.select("a", "b"), "candidate-pairs")
    used = to_hubs.select(F.explode(F.array("a", "b")).alias("shingle_class"))
    links = _confirmed(to_hubs, _sets_of(used, classes, docs, shingle_words), percent)
    groups = written(connected_components(links), "groups")

    labelled = written(
        members.where("shingle_class <> center")
        .select("center", "shingle_class")
        .distinct()
        .join(groups, F.col("shingle_class") == F.col("node"), "left")
        .select("center", "shingle_class", F.coalesce("component", "shingle_class").alias("component")),
        "labelled-members",
    )
    largest = (
        labelled.groupBy("center", "component")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("center")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.max_by("component", F.struct("size", "component")).alias("largest"),
        )
        .where("components > 1")
        .select("center", "largest")
    )
    open_members = written(
        labelled.join(largest, "center").join(narrow, "shingle_class"), "open-members"
    )
    used = open_members.select(F.explode(F.array("shingle_class", "center")).alias("shingle_class"))
    sets = _sets_of(used, classes, docs, shingle_words)
    differences = written(_differences(open_members, sets), "difference-counts")
    open_members = open_members.join(differences, ["center", "shingle_class"])
    across = (
        open_members.where("component <> largest")
        .alias("x")
        .join(
            open_members.alias("y"),
            (F.col("x.center") == F.col("y.center"))
            & (F.col("x.component") != F.col("y.component"))
            & (
                (F.col("y.component") == F.col("y.largest"))
                | (F.col("x.shingle_class") < F.col("y.shingle_class"))
            )
            & _can_agree("x", "y", percent)
            & _close("x", "y", percent),
        )
        .select(*_pair("x.shingle_class", "y.shingle_class"))
        .distinct()
    )
    more = _confirmed(written(across, "candidate-pairs"), sets, percent)
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    groups = connected_components(joined)

    named = (
        prints.where("shingle_class is not null")
        .groupBy("shingle_class")
        .agg(F.min("doc_id").alias("first_id"))
        .join(groups, F.col("shingle_class") == F.col("node"), "left")
        .select("shingle_class", "first_id", F.coalesce("component", "shingle_class").alias("root"))
    )
    named = written(named, "named-classes")
    roots = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = written(named.join(roots, "root").select("shingle_class", "root", "component_id"), "labels")
    return (
        prints.select("doc_id", "n_shingles", "shingle_class")
        .join(labels, "shingle_class", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("shingle_class").isNull(), F.col("doc_id"))
            .otherwise(F.col("component_id"))
            .alias("component_id"),
            "root",
        )
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            F.col("root").alias("group_key"),
        )
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked texts, with all columns of ``docs``; rows without words
    all stay. Rows are told apart by number, so ids may be null or repeated."""
    rows = written(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id")),
        "numbered-texts",
    )
    found = near_duplicates(rows.select("doc_id", "row.text"), shingle_words, percent)
    return rows.join(found.where("kept").select("doc_id"), "doc_id").select("row.*")
