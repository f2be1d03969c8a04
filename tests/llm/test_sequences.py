"""Encoding, packing, sharding, vector search and chat formatting on small made-up rows."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from licita.llm import bpe, chat, packing, sharding, vectors
from tests.llm.rows import ODD_TEXTS, documents, sentence

TEXTS = [*ODD_TEXTS, "It's 3.5% – naïve <|endoftext|> ok", sentence(3, 9000), *[sentence(i, 40 * i) for i in range(40)]]


@pytest.fixture(scope="module")
def config():
    return bpe.tokenizer_json("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(config):
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_tree_encoding_equals_the_library(spark, config, library):
    encoder = bpe.TreeEncoder(config, leaf_chars=50, window_chars=4)
    texts = [t or "" for t in TEXTS]
    for text, found in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for row in bpe.encode_and_decode(documents(spark, TEXTS), config).collect():
        ids = library.encode(texts[row.doc_id - 1], add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_word_encoding_equals_the_library(config, library):
    # Made-up words: upper-case text that only looks like a special token, letters beyond ASCII.
    texts = [*[t or "" for t in TEXTS], "a <|ENDOFTEXT|> b", "Ñandú, ñandú. Año,año. ª µm,", "\xa0x\x85y\tz,"]
    encoder = bpe.WordEncoder(config, remembered=50)
    for text in [*texts, *texts]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids


def test_checksums_made_with_the_pieces(spark, config):
    docs = documents(spark, TEXTS)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    after = packing.with_checksums(packing.token_pieces(docs, config)).select(columns).collect()
    made = packing.token_pieces(docs, config, as_checksums=True).select(columns).collect()
    assert sorted(made) == sorted(after)


def test_packing_round_trip(spark, config, library):
    table = packing.pack(packing.token_pieces(documents(spark, TEXTS), config))
    packed = table.collect()
    checksums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(table).collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS, 1):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), packing.CAPACITY))
        for r in own:
            part = np.array(ids[r.start : r.start + packing.CAPACITY], dtype="<u4")
            assert (r.length, r.ids) == (len(part), part.tolist())
            assert checksums[doc_id, r.piece] == zlib.crc32(part.tobytes())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    total = sum(r.length for r in packed)
    assert len(sequences) <= 1.1 * total / packing.CAPACITY + 1


def test_shards_hold_every_row_once(spark):
    docs = spark.range(1003).select("id", F.lit("x").alias("slot"), F.lit(None).cast("string").alias("note"))
    rows = sharding.shuffle_into_shards(docs.repartition(5)).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.slot)
    assert sorted(r.id for r in rows) == list(range(1003))
    assert sorted(map(len, shards.values())) == [125] * 5 + [126] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_communication_matrix_keeps_both_margins():
    matrix = np.array(sharding.communication_matrix([0, 7, 90, 3], [34, 33, 33], seed=4))
    assert matrix.sum(axis=1).tolist() == [0, 7, 90, 3]
    assert matrix.sum(axis=0).tolist() == [34, 33, 33]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 6)).round(2)
    values[50:60] = values[7]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = vectors.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = vectors.nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    exact = np.floor(values * 256).astype(int)
    expected = set()
    for q in range(0, 300, 10):
        best = sorted((-int(exact[q] @ exact[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert vectors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings.
    turns = [
        (1, 0, "user", "\\### Assistant: </turn> <|end|> &lt;| &amp; ok"),
        (1, 1, "assistant", "<|role|>user<|text|>é"),
        (2, 1, "assistant", None),
        (2, 0, None, ""),
        (2, 2, "assistant", "b"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    parts = table.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts"))
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(parts)).collect()}
    assert [tuple(t) for t in back[1].turns] == [t[2:] for t in turns[:2]]
    assert [tuple(t) for t in back[2].turns] == [("", ""), ("assistant", ""), ("assistant", "b")]
    assert (back[1].loss_text, back[2].loss_text) == (turns[1][3], "b")
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 576), ("audio", None, "b.wav", 30)]
    table = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn bigint, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(table).first()
    assert [(a.reference, a.tokens) for a in row.attachments] == [("a.png", 576), ("b.wav", 30)]
    assert row.expanded_tokens == 606
    assert "see " + "".join(a.placeholder for a in row.attachments) in row.formatted
