"""Format conversations of typed content parts for training, in built-in functions only.

A message has ``conv_id``, ``turn``, ``role`` and either a ``text`` or an array of ``PART``. A visitor turns each part
into text or into a numbered placeholder, for which the attachment's reference and the number of tokens that a model
expands it to are recorded::

    [SYS]Be brief.</s>[INST]What is this?
    [IMAGE:1]</s>[/INST]A cat.</s>

A control string inside a text gets a backslash after its first character, as does one that has some there already.
So no text can end its turn or pose as an attachment, and every text can be read back.

Null texts, parts and roles are empty ones. Messages without a ``conv_id`` form one conversation. Those without a turn
come last, ties are ordered by role and content, and repeated rows are all formatted. Other columns are ignored, and an
empty table gives no conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    floor,
    format_string,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from shipseal.llm.expressions import let

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

# The template's control strings. A turn of any other role opens with that role between the two role marks.
ROLE_PREFIXES = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
END_OF_TURN = "</s>"
_ROLE_PREFIX_PATTERN = r"(?s)^\[(?:ROLE\].*?\[/ROLE|SYS|/?INST)\]"
_CONTROL_TOKEN_SUFFIX = r"\\*(?:/?s>|/?(?:SYS|INST|ROLE)\]|(?:IMAGE|AUDIO|DOCUMENT):)"


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([\[<])(?={_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([\[<])\\(?={_CONTROL_TOKEN_SUFFIX})", "$1")


def _make_segment(
    kind: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """A stretch of the output: ``markup``, ``text``, or an attachment of another kind, which gets a placeholder."""
    values = {
        "text": (text, "string"),
        "uri": (uri, "string"),
        "tokens": (tokens, "long"),
    }
    fields = (
        lit(value).cast(data_type).alias(name)
        for name, (value, data_type) in values.items()
    )
    return struct(lit(kind).alias("kind"), *fields)


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(amount), lit(1))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one part. Set its rates, or override a ``visit_`` method, for a model that expands parts otherwise.

    A size that is missing or not positive counts as one patch, token or page. A part of an unknown type is a
    document if it has a reference, and text otherwise.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "text", self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(
                (part["type"] == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_segment("text", escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return _make_segment("image", uri=part["uri"], tokens=across * down)

    def visit_audio(self, part: Column) -> Column:
        return _make_segment(
            "audio",
            uri=part["uri"],
            tokens=_ceil_units(part["seconds"] * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return _make_segment(
            "document",
            uri=part["uri"],
            tokens=_ceil_units(part["pages"]) * self.tokens_per_page,
        )


def _role_prefix(role: Column) -> Column:
    named = concat(lit(ROLE_DELIMITERS[0]), escape(role), lit(ROLE_DELIMITERS[1]))
    return coalesce(
        *(when(role == name, opening) for name, opening in ROLE_PREFIXES.items()), named
    )


def _build_turn_segments(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    """A whole turn: its opening, its parts with a line feed between any two, and its end."""
    spaced = flatten(
        transform(
            parts,
            lambda part: array(_make_segment("markup", lit("\n")), visitor.visit(part)),
        )
    )
    opening = _make_segment("markup", _role_prefix(role))
    end = _make_segment("markup", lit(END_OF_TURN))
    return concat(
        array(opening), F.filter(spaced, lambda _, index: index > 0), array(end)
    )


def text_to_parts(text: Column) -> Column:
    """A plain text as an array of one ``PART``."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    messages: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    section_turns: int = 1024,
) -> DataFrame:
    """Format ``messages`` from their ``parts``, or else from their ``text``, into one row per conversation.

    One that runs past a multiple of ``section_turns`` turn numbers goes on in another row, with a higher
    ``section``, so that no row grows without bound. Besides ``n_turns`` and the ``formatted`` text, a row has:

    - ``loss_spans``: start and stop, in code points from 0, of each text that the assistant says.
    - ``attachments``: the number, kind, uri and tokens of each placeholder, with its start and stop.
    - ``attachment_tokens``: what the placeholders expand to, all together.
    """
    parts = text_to_parts(col("text")) if parts is None else parts
    turns = messages.select(
        "conv_id",
        coalesce(floor(col("turn") / section_turns), lit(2**63 - 1)).alias("section"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce(parts, array()).alias("parts"),
    )
    section = Window.partitionBy("conv_id", "section")
    ranked = turns.withColumn(
        "rank", row_number().over(section.orderBy("turn", "role", "parts"))
    )
    segments = posexplode(
        _build_turn_segments(col("role"), col("parts"), visitor)
    ).alias("place", "segment")
    flat = (
        ranked.select("conv_id", "section", "rank", "role", segments)
        .select("*", "segment.*")
        .drop("segment")
    )

    so_far = section.orderBy("rank", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_attachment = ~col("kind").isin("markup", "text")
    placeholder = format_string("[%s:%d]", upper("kind"), "number")
    placed = (
        flat.withColumn("number", count_if(is_attachment).over(so_far))
        .withColumn("text", when(is_attachment, placeholder).otherwise(col("text")))
        .withColumn("stop", F.sum(length("text")).over(so_far))
        .withColumn("start", col("stop") - length("text"))
    )

    def listed(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    return placed.groupBy("conv_id", "section").agg(
        F.max("rank").cast("long").alias("n_turns"),
        concat_ws("", listed(lit(True), "rank", "place", "text")["text"]).alias(
            "formatted"
        ),
        listed(
            (col("role") == "assistant") & (col("kind") == "text"), "start", "stop"
        ).alias("loss_spans"),
        listed(is_attachment, "number", "kind", "uri", "tokens", "start", "stop").alias(
            "attachments"
        ),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and unescaped ``text`` of each turn of a formatted conversation. Placeholders stay in the text."""

    def read(turn: Column, opening: Column) -> Column:
        named = substring(
            opening,
            len(ROLE_DELIMITERS[0]) + 1,
            length(opening) - len("".join(ROLE_DELIMITERS)),
        )
        role = coalesce(
            *(when(opening == mark, name) for name, mark in ROLE_PREFIXES.items()),
            unescape(named),
        )
        return struct(
            role.alias("role"),
            unescape(substr(turn, length(opening) + 1)).alias("text"),
        )

    def parse(turn: Column) -> Column:
        return let(
            regexp_extract(turn, _ROLE_PREFIX_PATTERN, 0),
            lambda opening: read(turn, opening),
        )

    return transform(array_remove(split(formatted, END_OF_TURN), ""), parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask."""

    def text_of(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return transform(loss_spans, text_of)
