"""Conversations as training text, from typed content parts.

A turn holds parts of a kind (text, image, audio, document). A visitor walks them in order: text
is escaped, anything else becomes a placeholder naming its kind, turn and part, with its
reference and the tokens it expands to recorded beside the text. The template marks turns with
control strings that begin with ``<|``; texts are escaped so that none can hold one, and reading
the output back gives every text as it was. Assistant texts lie under the loss mask.

All steps are DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, BODY, END = "<|role|>", "<|text|>", "<|end|>"
PART = "struct<kind:string,text:string,reference:string,tokens:bigint>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def text_parts(text: Column) -> Column:
    """A plain text (null: empty) as the only part of its turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("reference"),
            F.lit(None).cast("bigint").alias("tokens"),
        )
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _placeholder(part: Column, turn: Column, number: Column) -> Column:
    return F.concat(
        F.lit("<|"), escaped(part["kind"]), F.lit(" "), turn, F.lit("."), number + 1, F.lit("|>")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id, turn, role, parts``, parts an array of
    ``PART``): the ``formatted`` text, its ``loss_spans`` (start and length in code points), the
    ``attachments`` (placeholder, reference, tokens) in order and ``expanded_tokens``, the sum of
    their tokens.

    Turns follow ``turn``, equal ones role and text. A null role, kind or text counts as empty
    and a turn without parts as an empty text; rows without a ``conv_id`` form one conversation.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", F.to_json("parts"))
    numbered = turns.withColumn("nth", F.row_number().over(in_order))
    body = F.array_join(
        F.transform(
            "parts",
            lambda part, i: F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
                _placeholder(part, F.col("nth"), i)
            ),
        ),
        "",
    )
    attachments = F.filter(
        F.transform(
            "parts",
            lambda part, i: F.when(
                ~_is_text(part),
                F.struct(
                    _placeholder(part, F.col("nth"), i).alias("placeholder"),
                    part["reference"].alias("reference"),
                    F.coalesce(part["tokens"], F.lit(0)).alias("tokens"),
                ),
            ),
        ),
        lambda a: a.isNotNull(),
    )
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opening = F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(BODY))
    pieces = (
        numbered.select("*", body.alias("body"), attachments.alias("attachments"), opening.alias("opening"))
        .withColumn("piece", F.concat("opening", "body", F.lit(END)))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    )
    span = F.when(
        F.col("role") == "assistant",
        F.struct(
            (F.col("start") + F.length("opening")).alias("start"), F.length("body").alias("length")
        ),
    )
    return (
        pieces.select("conv_id", F.struct("nth", "piece", span.alias("span"), "attachments").alias("t"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("t"))
        .select(
            "conv_id",
            F.array_join("t.piece", "").alias("formatted"),
            F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
            F.flatten("t.attachments").alias("attachments"),
        )
        .withColumn(
            "expanded_tokens",
            F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, n: a + n),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns`` (role and text of each), the ``loss_text`` under the mask and
    ``formatted``, all read from the formatted text."""
    pieces = F.split("formatted", r"<\|end\|>")
    turns = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescaped(F.substring_index(F.substr(piece, F.lit(len(ROLE) + 1)), BODY, 1)).alias("role"),
            unescaped(F.substring_index(piece, BODY, -1)).alias("text"),
        ),
    )
    masked = F.transform(
        "loss_spans",
        lambda s: unescaped(F.substr("formatted", s["start"].cast("int") + 1, s["length"])),
    )
    return formatted.select(
        "conv_id", turns.alias("turns"), F.array_join(masked, "").alias("loss_text"), "formatted"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` (``conv_id, turn, role, text``) and returns what reading them
    back gives: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    back = read_back(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
