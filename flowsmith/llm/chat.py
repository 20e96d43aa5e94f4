"""Chat formatting: turns with typed content parts become one training text.

A conversation is written as ``<|turn|>role<|text|>content<|end|>`` per turn.
Text parts are escaped so that no text can forge these marks, and every other
part becomes a numbered placeholder ``<|image:0|>`` with its reference and
expanded token count recorded beside the text.  Everything is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.arrays import cut, once, running_sum, text_blocks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Part kinds that become placeholders.
ATTACHED = ("image", "audio", "document")
#: The role whose text is trained on.
TRAINED_ROLE = "assistant"

PARTS = "array<struct<kind:string,text:string,ref:string,n_tokens:int>>"


def escaped(text: Column) -> Column:
    """``text`` that can't form a ``<|``, not even with a part before it.

    A backslash doubles; a ``|`` at the start or after ``<`` becomes ``\\|``.
    """
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"\A\||(?<=<)\|", r"\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    none = F.lit(None).cast("string")
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"),
                            F.lit(0).alias("n_tokens")))


def _place_parts(turns: Column) -> Column:
    """Visit every part of the sorted turns in order and write it out.

    Each visited piece is ``(text, trained, attachment)``; placeholders are
    numbered through the conversation by the attachments before them.
    """
    piece = lambda text, trained, attachment=None: F.struct(
        text.alias("text"), trained.alias("trained"),
        (F.lit(None) if attachment is None else attachment)
        .cast("struct<kind:string,ref:string,n_tokens:int>").alias("attachment"))
    no = F.lit(False)

    def visit(part: Column, trained: Column) -> Column:
        attached = F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), part["n_tokens"].alias("n_tokens"))
        return F.when(part["kind"].isin(*ATTACHED), piece(part["kind"], no, attached)).otherwise(
            piece(escaped(part["text"]), trained))

    return F.flatten(F.transform(turns, lambda t: F.concat(
        F.array(piece(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), no)),
        F.transform(F.coalesce(t["parts"], F.array().cast(PARTS)),
                    lambda p: visit(p, F.coalesce(t["role"] == TRAINED_ROLE, no))),
        F.array(piece(F.lit(END), no)))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Returns ``formatted``; ``loss``, the spans of trained text in code points;
    and ``attachments`` in placeholder order, each with its kind, reference, token
    count and position.  Turns are ordered by number (null first), and turns
    with one number by role and parts; repeated rows are repeated turns.  A null
    role or text is empty, null parts are none, and rows with a null conv_id
    form one conversation.  Other columns are ignored.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    pieces = whole.select("conv_id", _place_parts(F.col("turns")).alias("pieces"))
    counted = pieces.select("conv_id", "pieces", running_sum(F.transform(
        "pieces", lambda p: p["attachment"].isNotNull().cast("int"))).alias("files"))
    written = counted.select("conv_id", F.zip_with("pieces", "files", lambda p, n: p.withField(
        "text", F.when(p["attachment"].isNull(), p["text"]).otherwise(F.concat(
            F.lit("<|"), p["text"], F.lit(":"), (n - 1).cast("string"), F.lit("|>"))))).alias("pieces"))
    measured = written.select("conv_id", "pieces", running_sum(F.transform(
        "pieces", lambda p: F.length(p["text"]))).alias("ends"))
    placed = measured.select("conv_id", F.zip_with("pieces", "ends", lambda p, end: p.withField("end", end).withField(
        "start", end - F.length(p["text"]))).alias("pieces"))
    return placed.select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"))).alias("loss"),
        F.transform(F.filter("pieces", lambda p: p["attachment"].isNotNull()), lambda p: p["attachment"].withField(
            "position", p["start"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role,text>>``; placeholders stay."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda t, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
        unescaped(F.regexp_extract(t, r"(?s)<\|text\|>(.*)<\|end\|>$", 1)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(once(text_blocks(formatted), lambda blocks: F.transform(
        loss, lambda s: unescaped(cut(blocks, s["start"], s["end"])))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and report what the output holds."""
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
