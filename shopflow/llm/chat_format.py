"""Chat conversations as training text, checked by parsing the text again.

Each turn is written as ``<s>role``, a line feed, the text and ``</s>``. The
parser splits at ``</s>``, takes what stands before the first line feed as the
role, and undoes escapes. A turn that the parser wouldn't give back unchanged is
escaped: ``\\`` becomes ``\\-`` and ``<`` becomes ``\\+``, so that no marker can be
left in it. Most texts need no escape and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
SCORED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\-")), F.lit("<"), F.lit("\\+"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\+"), F.lit("<")), F.lit("\\-"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.replace(F.substring(F.substring_index(piece, "\n", 1), len(OPEN) + 1, 1 << 30), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(F.substring(piece, F.length(F.substring_index(piece, "\n", 1)) + 2, (1 << 31) - 1)).alias("text")))


def scored_text(formatted: Column, mask: Column) -> Column:
    """Texts under the loss mask, unescaped, one for each turn (empty: none)."""
    return F.zip_with(F.slice(F.split(formatted, CLOSE, -1), 1, F.size(mask)), mask,
                      lambda piece, m: unescape(F.substring(piece, m["skip"] + 1, m["take"])))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", scored_roles: tuple[str, ...] = SCORED_ROLES) -> DataFrame:
    """One formatted text for each conversation, with a loss mask.

    Returns ``conv_id``, ``formatted``, ``loss_mask`` (for each turn, how many of
    its code points to ``skip`` and how many to ``take`` for the loss: the texts
    of ``scored_roles``) and ``exact`` (parsing ``formatted`` gives back the
    source). Null roles and texts count as empty; turns of equal number go by
    role and text; rows without a conversation id form one conversation. An
    empty table gives an empty result. A conversation is one value of the result
    and is put together in one task.
    """
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = turns.withColumn("same", F.coalesce(parse(render(F.col("role"), F.col("text"))) == source, F.lit(False)))
    role = F.when(F.col("same"), F.col("role")).otherwise(_escape_role(F.col("role")))
    text = F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text")))
    scored = F.col("role").isin(*scored_roles)
    written = plain.select("conv_id", F.struct(
        "turn", "role", "text", render(role, text).alias("piece"),
        F.struct((F.length(role) + len(OPEN) + 1).alias("skip"), F.when(scored, F.length(text)).otherwise(0).alias("take")).alias("mask"),
    ).alias("t"))
    joined = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    formatted = joined.select("conv_id", F.array_join("t.piece", "").alias("formatted"), F.col("t.mask").alias("loss_mask"),
                              F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("source"))
    return formatted.select("conv_id", "formatted", "loss_mask", (parse(F.col("formatted")) == F.col("source")).alias("exact"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and scored text, read back from the formatted text."""
    read = format_chats(turns).select("*", parse(F.col("formatted")).alias("turns"),
                                      F.array_join(scored_text(F.col("formatted"), F.col("loss_mask")), "").alias("scored"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("scored").cast("long").alias("loss_chars"), F.sha2("scored", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "exact")
