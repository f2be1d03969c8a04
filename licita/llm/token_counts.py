"""Counting the tokens of texts without encoding them.

A byte-level vocabulary splits a text into pre-tokens (mostly words with the space before them)
and encodes each on its own. So the tokens of a text are the sum, over its distinct pre-tokens, of
how often each occurs times the tokens it takes. The second number is found once per distinct
pre-token of the whole corpus.
"""

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from licita.llm.keyed_sums import entries_of, entry_lists, sums_per_row
from licita.llm.store import written
from licita.session import python_workers_import_package

TEXTS_AT_ONCE = 512
# The split pattern of byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters outside these ranges may be classed otherwise in another release of Unicode.
UNSETTLED = re.compile("[^\x00-ԯ‐-‧€]")


class PreTokenSplitter:
    """Splits texts into the pre-tokens that a byte-level vocabulary encodes one by one.

    Special tokens found in a text are pre-tokens of their own, as the library reads them. Texts
    with characters whose class depends on the release of Unicode are split by the library itself.
    """

    def __init__(self, config: str):
        parts = json.loads(config)
        split = parts.get("pre_tokenizer") or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True)
        added = parts.get("added_tokens", [])
        odd = [t for t in added if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]]
        if not plain or split.get("add_prefix_space") or parts.get("normalizer") or odd:
            raise ValueError("only byte-level vocabularies without normaliser or prefix space are counted")
        self.library = Tokenizer.from_str(config).pre_tokenizer
        self.pieces = regex.compile(SPLIT).findall
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def split_plain(self, text: str) -> list[str]:
        """The pre-tokens of a text whose special tokens count as ordinary text."""
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.pieces(text)

    def split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.split_plain(text)
        parts = self.special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.split_plain(part))]


def pretoken_frequencies(docs: DataFrame, config: str) -> DataFrame:
    """``doc_id, n_bytes, entries``: each text's UTF-8 length and how often it holds each of its
    distinct pre-tokens. A null text counts as empty and has none."""
    python_workers_import_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(config)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenSplitter(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [Counter(splitter.split(t or "")) for t in part.column("text").to_pylist()]
                keys = pa.array([k for f in found for k in f], pa.string())
                times = [n for f in found for n in f.values()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), entry_lists(keys, times, [len(f) for f in found])],
                    names=["doc_id", "n_bytes", "entries"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", n_bytes, "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, entries array<struct<key: string, times: int>>"
    )


def tokens_per_pretoken(pretokens: DataFrame, config: str) -> DataFrame:
    """``pretokens`` (one row per ``key``) with ``tokens``, the tokens each takes."""
    shared = pretokens.sparkSession.sparkContext.broadcast(config)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("key").to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(f) for f in found], pa.int64()))

    fields = ", ".join(f"{name} {kind}" for name, kind in pretokens.dtypes)
    return pretokens.mapInArrow(measure, f"{fields}, tokens bigint")


def count_tokens(docs: DataFrame, config: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``: the UTF-8 length of its text and the
    tokens that the vocabulary gives it, special tokens found in the text included.

    A null text counts as empty: no bytes and no tokens. Repeated rows and ids each give a row.
    """
    frequencies = pretoken_frequencies(docs, config)
    rows = written(
        frequencies.withColumn("row", F.monotonically_increasing_id()), "pre-tokens", "zstd"
    )
    distinct = entries_of(rows).groupBy("key").agg(F.count(F.lit(1)).alias("texts"))
    known = written(tokens_per_pretoken(distinct, config), "pre-token-sizes")
    sums = sums_per_row(rows, known, "texts", ["tokens"])
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("n_tokens")
    )
