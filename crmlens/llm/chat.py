"""Formatting conversations for chat training, in built-in Spark functions only.

A turn's content is a list of typed parts.  Text parts are written as they are,
with control strings escaped; image, audio and document parts become numbered
placeholders, and what they refer to is recorded with the number of tokens that
each placeholder stands for.  The loss mask covers the texts of the assistant.

Escaping puts a backslash after the first character of every control string
inside a text (and one more where there are some already), so no text can end
its turn or begin another, and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: First characters and rests of control strings, of this template and of common others.
_CONTROL = r"(<|\[)(\\*)(\|[A-Za-z_]+(?::[0-9]+)?\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPED = r"(<|\[)\\(\\*)(\|[A-Za-z_]+(?::[0-9]+)?\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"

PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Side of the square that one image token stands for, audio tokens a second, tokens a document page.
IMAGE_PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit("$1$2$3"))


def text_part(text: Column) -> Column:
    """Content that is one text."""
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty))


def _n_tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; at least 1."""
    image = F.ceil(part.width / IMAGE_PATCH) * F.ceil(part.height / IMAGE_PATCH)
    counted = (
        F.when(part.kind == "image", image)
        .when(part.kind == "audio", F.ceil(part.seconds * AUDIO_RATE))
        .when(part.kind == "document", part.pages.cast("bigint") * PAGE_TOKENS)
    )
    return F.greatest(F.coalesce(counted, F.lit(1)), F.lit(1)).cast("bigint")


def _visit(parts: Column) -> tuple[Column, Column]:
    """The flat text of a turn's parts, and its attachments in the order of their placeholders."""
    is_text = lambda p: F.coalesce(p.kind, F.lit("text")) == "text"
    attached = F.filter(parts, lambda p: ~is_text(p))
    number = lambda i: F.size(F.filter(F.slice(parts, 1, i), lambda p: ~is_text(p)))
    flat = F.transform(
        parts,
        lambda p, i: F.when(is_text(p), escape(F.coalesce(p.text, F.lit("")))).otherwise(
            F.concat(F.lit("<|"), F.lower(p.kind), F.lit(":"), F.when(i == 0, 0).otherwise(number(i)).cast("string"), F.lit("|>"))
        ),
    )
    recorded = F.transform(attached, lambda p, i: F.struct(i.alias("number"), p.kind.alias("kind"), p.ref.alias("ref"), _n_tokens(p).alias("n_tokens")))
    return F.array_join(flat, ""), recorded


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, and ``turns``: per turn in order its
    ``start`` in ``formatted`` and ``n_chars``, where its body lies in it
    (``body_start``, ``body_chars``), ``in_loss``, and its ``attachments``.
    Rows are ordered by turn (null first), then role and text, so repeated rows
    stay and ties have one order.  Null roles, texts and parts count as empty.
    A conversation is one value of the result, so one task joins its turns.
    """
    body, attachments = _visit(F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)")))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(BODY))
    lines = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), body.alias("body"), attachments.alias("attachments"))
    lines = lines.withColumn("line", F.concat("head", "body", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.select(
        "conv_id",
        "line",
        F.row_number().over(in_order).alias("nth"),
        F.struct(
            F.coalesce(F.sum(F.length("line")).over(before), F.lit(0)).alias("start"),
            F.length("line").alias("n_chars"),
            F.length("head").alias("body_start"),
            F.length("body").alias("body_chars"),
            (F.col("role") == "assistant").alias("in_loss"),
            "attachments",
        ).alias("place"),
    )
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("nth", "line", "place"))).alias("all"))
    return gathered.select("conv_id", F.array_join("all.line", "").alias("formatted"), F.col("all.place").alias("turns"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from a formatted conversation."""
    lines = F.slice(F.split(formatted, F.lit(r"<\|turn\|>")), 2, 1 << 30)
    return F.transform(
        lines,
        lambda line: F.struct(
            unescape(F.substring_index(line, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(line, BODY, -1), END, 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, turns: Column) -> Column:
    """The texts under the loss mask, in order, cut from a formatted conversation by its places."""
    lines = F.slice(F.split(formatted, F.lit(r"(?=<\|turn\|>)")), 1, 1 << 30)
    masked = F.filter(F.arrays_zip(lines.alias("line"), turns.alias("place")), lambda x: x.place.in_loss)
    return F.transform(masked, lambda x: unescape(F.substring(x.line, x.place.body_start + 1, x.place.body_chars)))
