"""The jobs of this subpackage over a folder of tables, each ``job(spark, tables_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm import (
    alignment,
    bpe,
    brown,
    neardup,
    packing,
    phrases,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
    vectors,
)
from licita.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: too short, too repetitive, or far from the
    character and common-word histograms of every language."""
    return quality.judge_texts(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, on sets of four-word shingles with a
    similarity of 0.8 or more, and whether it is the one to keep."""
    return neardup.near_duplicates(
        read_table(spark, tables_dir, "documents"), shingle_words=4, percent=80
    ).select("doc_id", "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, cut and packed into sequences of 2048, with a checksum of the
    ids of each piece and its place."""
    pieces = packing.token_pieces(
        read_table(spark, tables_dir, "documents"), bpe.tokenizer_json(TOKENIZER), as_checksums=True
    )
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.encoding_digests(bpe.encode_and_decode(docs, bpe.tokenizer_json(TOKENIZER)))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in uniformly random order in eight shards whose row counts differ by one at
    most, with the size and checksum of each text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows nearest by inner product to every embedding whose id is divisible by 50."""
    rows = vectors.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return vectors.nearest_vectors(rows, rows.where("vec_id % 50 = 0"))


def _remainder_5(doc_id: str) -> Column:
    """A fixed fifth per value: the checksum of the id as text, modulo 5 (null: as empty)."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(5))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under single-token counts and under the class-based
    bigram model, both learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return brown.score_texts(
        docs.select("doc_id", "text", (_remainder_5("doc_id") == 1).alias("held_out"))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document from 0 to 1, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder_5("doc_id") == 0
    model = toxicity.train(
        toxicity.labelled_sample(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    )
    return toxicity.score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts and digest of those with a pattern, and the spans of
    all, with the random strings that the character models find."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.learn_log_ratios(secret_scan.labelled_strings(docs))
    return secret_scan.secret_digests(docs, ratios)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens."""
    counted = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), bpe.tokenizer_json(BYTE_TOKENIZER)
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document: the groups between shared
    cuts, and how common the linked pairs of tokens are in all documents."""
    model = alignment.model_file(PIECE_TOKENIZER)
    aligned = alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), bpe.tokenizer_json(BYTE_TOKENIZER), model
    )
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    digests = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "entries")
    return alignment.link_agreement(digests, alignment.PieceTokens(model).size)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words per language."""
    return phrases.top_phrases(read_table(spark, tables_dir, "documents"))
