"""Secrets in texts: known patterns, and Markov models of characters for those no pattern knows.

Three kinds have a pattern: values assigned to a name like ``password``, cloud access keys and long
hexadecimal strings. Any other long run of key characters is read by two Markov models, one of
random strings and one of ordinary identifiers. It counts as a secret where the first explains its
character pairs far better than the second, by log-likelihood ratio.

Everything is done by DataFrame functions. What the models learn is one number per pair of
characters. A text is cut at its matches, so the work grows with its length, however many secrets
it holds.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# A string must be this much likelier (in natural logarithms) as a random one: about as much as
# ordinary strings outnumber secrets.
MIN_LOG_RATIO = 12.0
SMOOTHING = 0.1
SAMPLE_TEXTS = 2000
SAMPLE_KEYS = 2000
MASK = "[secret]"
BLOCK = 256


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """The sums of an array of whole numbers up to each element. Works in blocks, since an array
    that grows by one element is copied each time."""

    def totals(part: Column) -> Column:
        return F.aggregate(
            part,
            F.array().cast("array<bigint>"),
            lambda done, x: F.concat(
                done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)
            ),
        )

    def joined(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return _let(
            ends,
            lambda e: F.flatten(
                F.transform(
                    blocks,
                    lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(e, i - 1), F.lit(0))),
                )
            ),
        )

    def blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: totals(F.slice(v, i, F.lit(BLOCK))))

    return _let(values, lambda v: _let(blocks(v), joined))


def _is_secret(kind: str, found: Column, log_ratios: Column | None) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(found, ASSIGN, 2)) >= 6
    if kind in ("access", "hex"):
        return found.isNotNull()
    pairs = F.regexp_extract_all(found, F.lit("(?=(..))"), F.lit(1))
    place = lambda char: F.position(char, F.lit(ALPHABET)) - 1
    ratio = F.aggregate(
        pairs,
        F.lit(0.0),
        lambda total, pair: total
        + F.get(log_ratios, place(F.left(pair, F.lit(1))) * len(ALPHABET) + place(F.right(pair, F.lit(1)))),
    )
    # Digits alone are numbers, not keys.
    return found.rlike("[A-Za-z]") & (ratio >= MIN_LOG_RATIO)


_PATTERNS = dict(zip(KINDS, [ASSIGN, ACCESS, HEX, CANDIDATE]))


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at its matches: what stands before each, and the match (null at the end).

    The text is bound first: it may be an expression that is costly to evaluate twice."""
    pattern = F.lit(_PATTERNS[kind])

    def cut(whole: Column) -> Column:
        return F.zip_with(
            F.split(whole, pattern, -1),
            F.regexp_extract_all(whole, pattern, F.lit(0)),
            lambda before, found: F.struct(before.alias("before"), found.alias("found")),
        )

    return _let(text, cut)


def _spans(text: Column, kind: str, log_ratios: Column | None = None) -> Column:
    """``start, nth, kind, end`` of each secret of a kind, in code points."""

    def placed(pieces: Column) -> Column:
        lengths = F.transform(
            pieces,
            lambda p: (F.length(p["before"]) + F.coalesce(F.length(p["found"]), F.lit(0))).cast("bigint"),
        )
        every = _let(
            running_totals(lengths),
            lambda ends: F.transform(
                pieces,
                lambda p, i: F.when(
                    _is_secret(kind, p["found"], log_ratios),
                    F.struct(
                        (F.get(ends, i) - F.length(p["found"])).alias("start"),
                        F.lit(KINDS.index(kind)).alias("nth"),
                        F.lit(kind).alias("kind"),
                        F.get(ends, i).alias("end"),
                    ),
                ),
            ),
        )
        return F.filter(every, lambda s: s.isNotNull())

    return _let(_pieces(text, kind), placed)


def _replaced(text: Column, kind: str, by, log_ratios: Column | None = None) -> Column:
    """The text with each secret of a kind replaced by ``by(secret)``."""
    return F.array_join(
        F.transform(
            _pieces(text, kind),
            lambda p: F.concat(
                p["before"],
                F.when(_is_secret(kind, p["found"], log_ratios), by(p["found"])).otherwise(
                    F.coalesce(p["found"], F.lit(""))
                ),
            ),
        ),
        "",
    )


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``string, random`` to learn from: keys as generators write them (base 64, letters and
    digits, hexadecimal) and identifiers of one or two words of the texts of ``docs``, in the usual styles.

    Words come from the ``SAMPLE_TEXTS`` different texts with the smallest hashes."""
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    keys = spark.range(SAMPLE_KEYS).select(
        F.explode(
            F.array(
                F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", ""), digest
            )
        ).alias("string"),
        F.lit(True).alias("random"),
    )
    hashed = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    last = hashed.select("text_hash").distinct().orderBy("text_hash").limit(SAMPLE_TEXTS)
    cut = last.agg(F.max("text_hash")).first()[0]
    texts = hashed.where(F.col("text_hash") <= F.lit(cut)).dropDuplicates(["text_hash"])
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]+(?: [A-Za-z]+)?"), F.lit(0))).alias("w")
    )
    snake = F.replace("w", F.lit(" "), F.lit("_"))
    names = words.select(
        F.explode(F.array(snake, F.upper(snake), F.replace(F.initcap("w"), F.lit(" "), F.lit("")))).alias(
            "string"
        ),
        F.lit(False).alias("random"),
    )
    return keys.unionByName(names)


def learn_log_ratios(strings: DataFrame) -> list[float]:
    """For each pair of characters of ``ALPHABET``, the logarithm of how much likelier the second
    follows the first in random strings than in others. ``strings`` has ``string, random``."""
    size = len(ALPHABET)
    counts = {True: [SMOOTHING] * size * size, False: [SMOOTHING] * size * size}
    pairs = strings.select(
        "random",
        F.explode(F.regexp_extract_all("string", F.lit(f"(?=([{ALPHABET}]{{2}}))"), F.lit(1))).alias("pair"),
    )
    for row in pairs.groupBy("random", "pair").count().collect():
        first, second = map(ALPHABET.index, row["pair"])
        counts[row["random"]][first * size + second] += row["count"]
    sums = {k: [sum(v[i : i + size]) for i in range(0, size * size, size)] for k, v in counts.items()}
    return [
        math.log(counts[True][i] / sums[True][i // size])
        - math.log(counts[False][i] / sums[False][i // size])
        for i in range(size * size)
    ]


def _table(log_ratios: list[float]) -> Column:
    return F.split(F.lit(" ".join(f"{x:.4f}" for x in log_ratios)), " ").cast("array<double>")


def find_secrets(text: Column, log_ratios: list[float]) -> Column:
    """The secrets of a text: an array of ``start, nth, kind, end`` in order of start and kind.

    Positions are code points, ends exclusive. Kinds with a pattern may overlap each other; random
    strings are looked for outside of them. A null text has none."""
    text = F.coalesce(text, F.lit(""))

    def with_random(known: Column) -> Column:
        rest = text
        for kind in KINDS[:3]:
            rest = _replaced(rest, kind, lambda found: F.repeat(F.lit(" "), F.length(found)))
        rest = F.when(F.size(known) == 0, text).otherwise(rest)
        return F.array_sort(F.concat(known, _spans(rest, "random", _table(log_ratios))))

    return _let(F.concat(*[_spans(text, kind) for kind in KINDS[:3]]), with_random)


def mask_secrets(text: Column, log_ratios: list[float]) -> Column:
    """The text with every secret replaced by ``MASK``; an assigned value keeps its name. A null
    text stays null."""

    def masked(kind: str):
        if kind == "assign":
            return lambda found: F.concat(F.regexp_extract(found, ASSIGN, 1), F.lit(f"={MASK}"))
        return lambda found: F.lit(MASK)

    for kind in KINDS:
        text = _replaced(text, kind, masked(kind), _table(log_ratios))
    return text


def secret_digests(docs: DataFrame, log_ratios: list[float]) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every row of ``docs``: counts
    and a digest of the secrets with a pattern, and all spans as ``kind:start:end``."""
    found = docs.select("doc_id", find_secrets(F.col("text"), log_ratios).alias("secrets"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
