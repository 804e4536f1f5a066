"""Formatting conversations for training, with attachments as placeholders and a mask of what to learn.

A turn's content is a list of typed parts. A visitor turns each part into
text: text parts as they are, images, audio and documents as a placeholder
that names their place, while their references and the tokens they will
expand to are recorded beside. Text can't forge a mark of the template:
whatever looks like a control string is escaped, and `read_turns` undoes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
LEARNED_ROLE = "assistant"

#: Tokens that an attachment expands to: one per square of pixels, per part of a second, or so many per page.
IMAGE_SQUARE = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800

PARTS_TYPE = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_ATTACHMENTS = ("image", "audio", "document")

# A control string opens with < or [ and goes on as one of these; an escaped one has a backslash more in between.
_CONTROL_TAILS = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Text in which no control string is left, neither of this template nor a common sentence or instruction mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAILS, "$1$2$3")


def text_part(text: Column) -> Column:
    """The content of a turn that is nothing but text."""
    absent = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(F.lit(None).cast(kind).alias(name) for name, kind in absent.items())))


def _expanded_tokens(part: Column) -> Column:
    squares = F.ceil(part["width"] / IMAGE_SQUARE) * F.ceil(part["height"] / IMAGE_SQUARE)
    tokens = (
        F.when(part["type"] == "image", squares)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*_ATTACHMENTS), F.lit(False))


def flatten_parts(parts: Column) -> Column:
    """One text for a list of parts: text escaped, each attachment as `<|type:place|>` with its place in the list.

    Neighbouring texts are joined before they are escaped, so that they can't
    form a control string together. Parts of another type, or of none, count
    as text; null lists and texts are empty.
    """
    placeholder = lambda part: F.concat(F.lit("<|"), part["type"], F.lit(":"), part["place"].cast("string"), F.lit("|>"))
    placed = F.transform(parts, lambda part, place: F.struct(part["type"].alias("type"), part["text"].alias("text"), place.alias("place")))
    state = lambda done, open_text: F.struct(done.alias("done"), open_text.alias("open"))
    visited = lambda so_far, part: F.when(
        _is_attachment(part), state(F.concat(so_far["done"], escape(so_far["open"]), placeholder(part)), F.lit(""))
    ).otherwise(state(so_far["done"], F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))))
    joined = F.aggregate(placed, state(F.lit(""), F.lit("")), visited, lambda end: F.concat(end["done"], escape(end["open"])))
    return F.coalesce(joined, F.lit(""))


def attachments(parts: Column) -> Column:
    """The attachments among the parts: place, type, reference and the tokens each expands to."""
    listed = F.transform(parts, lambda part, place: F.struct(place.alias("place"), part["type"].alias("type"), part["ref"].alias("ref"), _expanded_tokens(part).alias("tokens")))
    return F.coalesce(F.filter(listed, _is_attachment), F.array())


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: `formatted`, `loss_spans` (start and length of what to learn), `attachments` and `attachment_tokens`.

    Turns are in order of `turn`; rows that tie, repeated ones included, all
    stay, ordered by role and content. Null roles are empty. A conversation is
    one training text, so its turns meet in one task; its size is that of the
    text, whatever the number of conversations.
    """
    content, who = flatten_parts(F.col(parts)), F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(F.col(key).alias("_key"), F.col(turn).alias("_turn"), who.alias("_role"), content.alias("_content"), attachments(F.col(parts)).alias("_attached"))
    head = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(CONTENT))
    pieces = rows.withColumn("_head", head).withColumn("_piece", F.concat("_head", "_content", F.lit(END)))
    earlier = Window.partitionBy("_key").orderBy("_turn", "_role", "_content").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.withColumn("_start", F.coalesce(F.sum(F.length("_piece").cast("long")).over(earlier), F.lit(0)))
    collected = placed.groupBy("_key").agg(
        F.sort_array(F.collect_list(F.struct("_start", "_role", "_piece", F.length("_head").alias("_skip"), F.length("_content").alias("_length"), "_attached"))).alias("_turns")
    )
    learned = F.filter("_turns", lambda t: t["_role"] == LEARNED_ROLE)
    attached = F.flatten(F.transform("_turns", lambda t, n: F.transform(t["_attached"], lambda a: F.struct(n.alias("turn"), a["place"].alias("place"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return collected.select(
        F.col("_key").alias(key),
        F.array_join(F.transform("_turns", lambda t: t["_piece"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct((t["_start"] + t["_skip"]).alias("start"), t["_length"].alias("length"))).alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from a formatted conversation; placeholders stay as they are."""
    literal = lambda mark: mark.replace("|", "[|]")
    whole = F.filter(F.split(formatted, literal(END)), lambda piece: piece != "")
    halves = F.transform(whole, lambda piece: F.split(F.substr(piece, F.lit(len(TURN) + 1)), literal(CONTENT)))
    return F.transform(halves, lambda half: F.struct(unescape(half[0]).alias("role"), unescape(half[1]).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
