"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows its predecessor kept and returns rows with the columns of ``documents``;
the last returns the pieces of the packed sequences with their token ids. ``run`` writes every stage's rows to the
session's shared folder and goes on from there, so a lost executor costs one stage's work at most.
Rows with a null or empty text are no failure: the first stage rejects them as too short.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm import bpe, neardup, packing, quality, secret_scan, toxicity
from licita.llm.queries import TOKENIZER
from licita.llm.store import written
from licita.sources.tables import read_table


def _with_whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each whole row in one column, safe from columns that a step adds."""
    return docs.select(F.struct("*").alias("row"), "text", "lang")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short and repetitive texts and those far from the histograms of every language."""
    judged = quality.judge_texts(_with_whole_rows(docs), keep=["row"])
    return judged.where("kept").select("row.*")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that the model learned from ``labels`` calls toxic."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score_texts(_with_whole_rows(docs), model, keep=["row"])
    return scored.where("toxicity < 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of texts that share four fifths of their five-word shingles."""
    return neardup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts their characters again."""
    ratios = secret_scan.learn_log_ratios(secret_scan.labelled_strings(docs))
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text"), ratios))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the texts and packs them into sequences of equal length."""
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_json(TOKENIZER)))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
