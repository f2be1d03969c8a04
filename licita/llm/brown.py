"""Text scores from a class-based bigram model.

Every word of the texts to learn from has a class; the model gives a text the probability of its
sequence of classes times that of each word within its class. The classes are found in two steps:

* Exchange clustering of symbols: every symbol moves to the class where the class bigrams explain
  the texts best, until none moves. Symbols are the most frequent words and, for all other words,
  their last two letters.
* Clustering of all words: the classes of the symbols before and after each word are counted, and
  every word moves to the class whose neighbours are most like its own, until that tells hardly
  more about the neighbours than before.

The end of a text is a class of its own, and so are words that were not learned from: each of them
is as likely as half an occurrence, after any class.

Only sums by symbol or class and the counts and classes of at most ``FREQUENT_WORDS`` words pass
through the driver, all of fixed size; the latter go out to all tasks. Counts and classes of all
rarer words stay in a table that joins the texts' rare words; since each is rare, no key of that
join is large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.store import written
from licita.llm.words import word_endings, word_hashes
from licita.session import python_workers_import_package

SYMBOL_WORDS = 384
SYMBOL_ENDINGS = 126
SYMBOLS = SYMBOL_WORDS + SYMBOL_ENDINGS + 2
CLASSES = 48
LEAST_GAIN = 0.001  # of what the classes tell about their neighbours
FREQUENT_WORDS = 500_000
TOKENS_AT_ONCE = 2_000_000
SMOOTHING = 0.5
END = np.uint64(1)  # the token that ends every text
END_ENDING = 0
# Classes beyond those of words; the last marks places whose word is looked up by a join.
END_CLASS, UNSEEN_CLASS, RARE = CLASSES, CLASSES + 1, 255


def tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and endings of the words of a text (A-Z read as a-z) and of its end."""
    return (
        np.append(word_hashes(text, fold_case=True), END),
        np.append(word_endings(text), END_ENDING),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, ending, trained, total``: how often each token occurs in the texts to learn from
    and in all. ``docs`` has ``text`` and ``held_out``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def counted() -> pa.RecordBatch:
            every = np.concatenate([h[0] for h in held])
            endings = np.concatenate([h[1] for h in held])
            learn = np.repeat([not h[2] for h in held], [len(h[0]) for h in held])
            order = np.argsort(every, kind="stable")
            every, learn = every[order], learn[order]
            firsts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(every[firsts].view(np.int64)),
                    pa.array(endings[order[firsts]].astype(np.int32)),
                    pa.array(np.add.reduceat(learn.astype(np.int64), firsts)),
                    pa.array(np.diff(np.append(firsts, len(every)))),
                ],
                names=["token", "ending", "trained", "total"],
            )

        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for text, held_out in zip(texts, batch.column("held_out").to_pylist()):
                held.append((*tokens(text.as_py() or b""), held_out))
                size += len(held[-1][0])
                if size >= TOKENS_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (
        docs.select("text", "held_out")
        .mapInArrow(counts, "token bigint, ending int, trained bigint, total bigint")
        .groupBy("token", "ending")
        .agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))
    )


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each symbol of a square table of bigram counts, by exchange clustering."""
    n = len(bigrams)
    counts = bigrams.astype(float)
    weight = counts.sum(axis=0) + counts.sum(axis=1)
    belongs = np.zeros(n, dtype=np.int64)
    belongs[np.argsort(-weight, kind="stable")] = np.arange(n) % classes
    member = np.eye(classes)[belongs]
    # Smaller gains may be rounding, by which symbols would move back and forth for ever.
    least = 1e-9 * counts.sum()

    def entropy(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    moved = True
    while moved:
        moved = False
        table = member.T @ counts @ member
        for s in np.argsort(-weight, kind="stable"):
            out, into, own = counts[s] @ member, counts[:, s] @ member, counts[s, s]
            old = belongs[s]
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            # The gain of adding the symbol to each class, from the changed row and column.
            rows = (entropy(table + out) - entropy(table)).sum(axis=1)
            columns = (entropy(table + into[:, None]) - entropy(table)).sum(axis=0)
            corner = np.diag(table)
            both = entropy(corner + out + into + own) - entropy(corner)
            apart = entropy(corner + out) + entropy(corner + into) - 2 * entropy(corner)
            left, right = table.sum(axis=1) + into, table.sum(axis=0) + out
            spread = (
                entropy(left + out.sum() + own) - entropy(left)
                + entropy(right + into.sum() + own) - entropy(right)
            )
            gain = rows + columns + both - apart - spread
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                new = int(old)
            moved |= new != old
            belongs[s] = new
            member[s] = 0
            member[s, new] = 1
            table[new] += out
            table[:, new] += into
            table[new, new] += own
    return belongs


class _Symbols:
    """The symbol of each token: its own for the most frequent words and the end of a text, else
    one per ending, the last for all rare endings."""

    def __init__(self, words: np.ndarray, endings: np.ndarray):
        self.words = np.sort(words)
        self.of_ending = np.full(1 << 16, SYMBOLS - 1, dtype=np.int64)
        self.of_ending[endings] = SYMBOL_WORDS + 1 + np.arange(len(endings))

    def __call__(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, self.of_ending[endings])


def _bigrams(docs: DataFrame, symbols: _Symbols) -> np.ndarray:
    """How often each symbol follows each other one in the texts to learn from; a text begins
    after the end of another."""
    shared = docs.sparkSession.sparkContext.broadcast(symbols)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
        end = int(shared.value(np.array([END]), np.array([END_ENDING]))[0])
        for batch in batches:
            sequences = [np.array([end])]
            for text in batch.column("text").cast(pa.large_binary()):
                sequences.append(shared.value(*tokens(text.as_py() or b"")))
                if len(sequences) > 500:
                    line = np.concatenate(sequences)
                    total += np.bincount(line[:-1] * SYMBOLS + line[1:], minlength=len(total))
                    sequences = [np.array([end])]
            line = np.concatenate(sequences)
            total += np.bincount(line[:-1] * SYMBOLS + line[1:], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "n"]
        )

    found = (
        docs.where("not held_out")
        .select("text")
        .mapInArrow(pairs, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(SYMBOLS, SYMBOLS)


def _numbered(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words in order, where each stands first, and its number at every place."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    number = np.empty(len(words), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def word_contexts(docs: DataFrame, symbols: _Symbols, belongs: np.ndarray) -> DataFrame:
    """``token, contexts`` for every word of the texts to learn from: how often a symbol of each
    class stands before it (0 to ``CLASSES`` - 1) and after it (the next ``CLASSES``), as numbers
    times x 2 x ``CLASSES`` + context, where a context may occur more than once."""
    shared = docs.sparkSession.sparkContext.broadcast((symbols, belongs))
    width = 2 * CLASSES

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        symbols, belongs = shared.value
        words = np.concatenate([[END], *[h[0] for h in held]])
        endings = np.concatenate([[END_ENDING], *[h[1] for h in held]])
        distinct, firsts, number = _numbered(words)
        classes = belongs[symbols(distinct, endings[firsts])][number]
        at = np.flatnonzero(words != END)
        cells = number[at] * width
        cells = np.concatenate([cells + classes[at - 1], cells + CLASSES + classes[at + 1]])
        cells, times = np.unique(cells, return_counts=True)
        owner = cells // width
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        contexts = pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(cells)).astype(np.int32)),
            pa.array(times * width + cells % width),
        )
        return pa.RecordBatch.from_arrays(
            [pa.array(distinct[owner[starts]].view(np.int64)), contexts], names=["token", "contexts"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                held.append(tokens(text.as_py() or b""))
                size += len(held[-1][0])
                if size >= TOKENS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return (
        docs.where("not held_out")
        .select("text")
        .mapInArrow(count, "token bigint, contexts array<bigint>")
        .groupBy("token")
        .agg(F.flatten(F.collect_list("contexts")).alias("contexts"))
    )


def _likeness(table: np.ndarray) -> np.ndarray:
    """For each context and class the logarithm of the context's share in the class, in whole
    numbers, whose sums do not depend on their order."""
    smoothed = table + SMOOTHING
    return np.rint(4096 * np.log2(smoothed / smoothed.sum(axis=1, keepdims=True))).T


def _told(table: np.ndarray) -> float:
    """What the classes tell about their contexts: the mutual information times all counts."""
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / max(table.sum(), 1)
    return float((table * np.log(np.maximum(table, 1) / np.maximum(expected, 1e-300))).sum())


def _nearest_classes(batch: pa.RecordBatch, likeness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all contexts of each word, and the class they are most like."""
    lists, width = batch.column("contexts"), 2 * CLASSES
    times, context = np.divmod(lists.flatten().to_numpy(), width)
    word = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    counts = np.bincount(word * width + context, times, len(lists) * width).reshape(-1, width)
    return counts, (counts @ likeness).argmax(axis=1)


def word_classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """``token, class`` for every word of ``contexts``, starting from the counts of contexts by
    class in ``table``."""

    def sums(likeness: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, 2 * CLASSES))
            for batch in batches:
                counts, chosen = _nearest_classes(batch, likeness)
                total += np.eye(CLASSES)[chosen].T @ counts
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.astype(np.int32)), pa.array(total.ravel()[cells].astype(np.int64))],
                names=["cell", "n"],
            )

        found = (
            contexts.select("contexts")
            .mapInArrow(add, "cell int, n bigint")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toPandas()
        )
        out = np.zeros(CLASSES * 2 * CLASSES)
        out[found["cell"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
        return out.reshape(CLASSES, -1)

    before, told = -1.0, 0.0
    while told > before * (1 + LEAST_GAIN):
        likeness = _likeness(table)
        table = sums(likeness)
        before, told = told, _told(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = _nearest_classes(batch, likeness)[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("token"), pa.array(chosen.astype(np.int32))], names=["token", "class"]
            )

    return contexts.mapInArrow(choose, "token bigint, class int")


def learn_classes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``token, class`` for every word of the texts to learn from. ``counts`` has ``token``,
    ``ending`` and ``trained``, how often those texts hold the token."""
    top = (
        counts.where((F.col("trained") > 0) & (F.col("token") != int(END)))
        .orderBy(F.desc("trained"), "token")
        .limit(SYMBOL_WORDS)
        .toPandas()["token"]
    )
    own_symbol = np.append(top.to_numpy(dtype=np.int64).view(np.uint64), END)
    endings = (
        counts.where(~F.col("token").isin(own_symbol.view(np.int64).tolist()))
        .groupBy("ending")
        .agg(F.sum("trained").alias("n"))
        .orderBy(F.desc("n"), "ending")
        .limit(SYMBOL_ENDINGS)
        .toPandas()["ending"]
    )
    symbols = _Symbols(own_symbol, endings.to_numpy(dtype=np.int64))
    bigrams = _bigrams(docs, symbols)
    belongs = exchange_classes(bigrams)
    member = np.eye(CLASSES)[belongs]
    table = member.T @ bigrams @ member
    contexts = written(word_contexts(docs, symbols, belongs), "word-contexts")
    return word_classes(contexts, np.hstack([table.T, table]))


def text_classes(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, log_counts, classes`` for every row of ``docs``: the
    sum of the logarithms of its tokens' smoothed counts, and a byte per token with its class.
    ``words`` has ``token``, ``class``, ``trained`` and ``total``, its counts."""
    spark = docs.sparkSession
    size = F.floor(F.log2("total") * 4)
    levels = words.groupBy(size.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()
    level, room = 1 << 10, FREQUENT_WORDS
    for row in sorted(levels, key=lambda r: -r["level"]):
        room -= row["n"]
        if room < 0:
            break
        level = row["level"]
    common = (size >= level) | (F.col("token") == int(END))
    frequent = words.where(common).select("token", "class", "trained").toPandas()
    hashes = frequent["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(
        (
            hashes[order],
            frequent["class"].to_numpy(dtype=np.uint8)[order],
            frequent["trained"].to_numpy(dtype=np.int64)[order],
        )
    )

    def looked_up(rows: pa.RecordBatch, texts: list[np.ndarray], first_row: int) -> pa.RecordBatch:
        hashes, classes, trained = shared.value
        distinct, _, number = _numbered(np.concatenate(texts))
        at = np.minimum(np.searchsorted(hashes, distinct), len(hashes) - 1)
        common = hashes[at] == distinct
        line = np.where(common, classes[at], RARE).astype(np.uint8)[number]
        logs = np.where(common, np.log10(trained[at] + SMOOTHING), 0)[number]
        known = (common & (trained[at] > 0))[number]
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        rare = np.flatnonzero(line == RARE)
        return pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                rows.column("held_out"),
                pa.array(first_row + np.arange(len(texts))),
                pa.array(sizes),
                pa.array(np.add.reduceat(known.astype(np.int64), ends - sizes)),
                pa.array(np.add.reduceat(logs, ends - sizes)),
                pa.array([line[end - n : end].tobytes() for end, n in zip(ends, sizes)], pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, np.append(0, ends)).astype(np.int32)),
                    pa.array(distinct[number[rare]].view(np.int64)),
                ),
            ],
            names=["doc_id", "held_out", "row", "n_tokens", "known", "logs", "line", "rare"],
        )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, size, start = [], 0, 0
            for i, text in enumerate(batch.column("text").cast(pa.large_binary()), 1):
                texts.append(np.append(word_hashes(text.as_py() or b"", fold_case=True), END))
                size += len(texts[-1])
                if size >= TOKENS_AT_ONCE or i == len(batch):
                    yield looked_up(batch.slice(start, i - start), texts, row + start)
                    texts, size, start = [], 0, i
            row += len(batch)

    found = written(
        docs.select("doc_id", "text", "held_out").mapInArrow(
            look_up,
            "doc_id bigint, held_out boolean, row bigint, n_tokens bigint, known bigint, "
            "logs double, line binary, rare array<bigint>",
        ),
        "text-words",
    )
    rare = (
        found.select("row", F.posexplode("rare").alias("place", "token"))
        .join(words.where(~common), "token")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.col("trained") + SMOOTHING)).alias("rare_logs"),
            F.count_if(F.col("trained") > 0).alias("rare_known"),
            # In the order of the places.
            F.sort_array(F.collect_list(F.col("place").cast("bigint") * 256 + F.col("class"))).alias("rare"),
        )
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for line, rare in zip(batch.column("line"), batch.column("rare")):
                classes = np.frombuffer(line.as_py(), dtype=np.uint8)
                if rare.is_valid:
                    classes = classes.copy()
                    classes[classes == RARE] = rare.values.to_numpy() % 256
                lines.append(classes.tobytes())
            kept = batch.select(["doc_id", "held_out", "n_tokens", "n_known", "log_counts"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(lines, pa.binary())], names=[*kept.schema.names, "classes"]
            )

    return (
        found.drop("rare")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("log_counts"),
            "line",
            "rare",
        )
        .mapInArrow(
            fill,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
            "classes binary",
        )
    )


def _steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every token's class and the one before it as one number, and where each text starts. A
    text begins after the end of another."""
    line = np.frombuffer(b"".join(batch.column("classes").to_pylist()), dtype=np.uint8).astype(np.int64)
    sizes = batch.column("n_tokens").to_numpy()
    before = np.concatenate([[END_CLASS], line[:-1]])
    return before * (UNSEEN_CLASS + 1) + line, np.cumsum(sizes) - sizes


def _class_bigrams(texts: DataFrame) -> np.ndarray:
    """How often each class follows each other one in the texts to learn from."""
    n = UNSEEN_CLASS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(_steps(batch)[0], minlength=n * n)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "n"]
        )

    found = (
        texts.where("not held_out")
        .select("n_tokens", "classes")
        .mapInArrow(count, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    out = np.zeros(n * n)
    out[found["cell"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return out.reshape(n, n)


def _log_steps(bigrams: np.ndarray, tokens_in: np.ndarray, words_in: np.ndarray) -> np.ndarray:
    """log10 of the probability of each class after each other one, over the smoothed count of
    its tokens: with the logarithm of a token's smoothed count this gives the token's."""
    overall = bigrams.sum(axis=0) + SMOOTHING
    overall[UNSEEN_CLASS] = 0
    overall /= overall.sum()
    steps = (bigrams + CLASSES * overall) / (bigrams.sum(axis=1, keepdims=True) + CLASSES)
    unseen = SMOOTHING / (tokens_in.sum() + SMOOTHING * (words_in.sum() + 2))
    steps *= 1 - unseen
    steps[:, UNSEEN_CLASS] = unseen
    return np.log10(steps) - np.log10(tokens_in + SMOOTHING * np.maximum(words_in, 1))


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for
    every row of ``docs`` (``doc_id, text, held_out``).

    ``base_score`` is the log10 probability under smoothed counts of single tokens, ``score``
    under the class model learned from the rows that are not held out, and ``perplexity`` the
    latter per token. Null texts count as empty: they consist of their end.
    """
    spark = docs.sparkSession
    python_workers_import_package(spark)
    counts = written(count_tokens(docs), "token-counts")
    own_class = F.when(F.col("token") == int(END), END_CLASS).otherwise(
        F.coalesce("class", F.lit(UNSEEN_CLASS))
    )
    words = written(
        counts.join(learn_classes(docs, counts), "token", "left").select(
            "token", own_class.alias("class"), "trained", "total"
        ),
        "word-classes",
    )
    texts = written(text_classes(docs, words), "text-classes")
    tokens_in, words_in = np.zeros((2, UNSEEN_CLASS + 1))
    for row in words.groupBy("class").agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).collect():
        tokens_in[row[0]], words_in[row[0]] = row[1:]
    train_tokens = int(tokens_in.sum())
    base_norm = float(np.log10(train_tokens + SMOOTHING * (words_in.sum() + 1)))
    log_steps = _log_steps(_class_bigrams(texts), tokens_in, words_in).ravel()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                steps, starts = _steps(batch)
                kept = batch.select(["doc_id", "held_out", "n_tokens", "n_known", "log_counts"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(np.add.reduceat(log_steps[steps], starts))],
                    names=[*kept.schema.names, "steps"],
                )

    return (
        texts.mapInArrow(
            add,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
            "steps double",
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * base_norm).alias("base_score"),
            (F.col("log_counts") + F.col("steps")).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
