"""Rebuilding conversations from their event logs, and formatting them for training. Built-in functions only.

Logs are partitioned by conversation. So that no conversation is too long for a task, it is handled in parts of
`turns_per_part` turn numbers; the texts of its parts, in order, make up the formatted conversation.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    length,
    lit,
    max_by,
    nvl,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from revloom.operators.columns import with_computed
from revloom.operators.skew import broadcast_if_small, lookup
from revloom.storage.scratch import materialize

# The kinds of event. A message opens with its role and any first text, and deltas add to it. An edit replaces its text,
# and a regeneration starts it again; either may change the role, and more deltas may follow.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
TURNS_PER_PART = 64
_PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: `### role: text</turn>` and a line feed.

    Inside roles and texts, a backslash is doubled, and a control string is broken by a backslash before its last
    character. So no text can open or close a turn, and dropping the added backslashes gives the text back.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (self.opening, self.separator, self.closing)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            end.endswith(end[:size])
            for end in (self.separator, self.closing)
            for size in range(1, len(end))
        ):
            raise ValueError(
                "the separator and the closing must not end the way they begin"
            )

    def escape(self, text: Column, *more_controls: str) -> Column:
        controls = (self.opening, self.closing, *more_controls)
        last_characters = [
            f"{re.escape(control[-1])}(?<={re.escape(control)})" for control in controls
        ]
        return regexp_replace(text, "|".join([r"\\", *last_characters]), r"\\$0")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.opening), self.escape(role, self.separator), lit(self.separator)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as a list of (`role`, `text`)."""

        def turn(piece: Column) -> Column:
            halves = split(
                substr(piece, lit(len(self.opening) + 1)), re.escape(self.separator), 2
            )
            return struct(
                self.unescape(halves[0]).alias("role"),
                self.unescape(halves[1]).alias("text"),
            )

        pieces = split(formatted, re.escape(self.closing + "\n"))
        return transform(array_remove(pieces, ""), turn)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped."""
        pieces = transform(
            loss_spans,
            lambda span: substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(array_join(pieces, ""))


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The final messages of a log of (`conv_id`, `turn`, `seq`, `kind`, `role`, `text`), whatever order it lies in.

    The events of a turn apply in the order of `seq`. Returns `conv_id`, `part`, `turn`, `message`, which orders the
    messages of a turn that opens several, and their `role` and `text`.

    An event that is delivered again counts once. Null ids, turns and sequence numbers are values that sort first. Ties
    in `seq` put openings before deltas and then go by content. Null texts and roles are empty. Events of an unknown or
    null kind are ignored, as are other columns. Events before a turn's first opening make a message of their own.
    """
    log = _assign_parts(events, turns_per_part).repartition(*_PART_KEY).distinct()
    kind = col("kind")
    ties = kind != MESSAGE, kind == DELTA, kind, "role", "text"
    by_sequence = Window.partitionBy(*_PART_KEY, "turn").orderBy("seq", *ties)
    so_far = by_sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = log.select(
        "*",
        row_number().over(by_sequence).alias("step"),
        count_if(kind == MESSAGE).over(so_far).alias("message"),
        count_if(kind != DELTA).over(so_far).alias("draft"),
    )
    is_final = col("draft") == F.max("draft").over(
        Window.partitionBy(*_PART_KEY, "turn", "message")
    )
    # Superseded drafts are not gathered, so a group holds one message's text at most.
    pieces = numbered.withColumn("piece", when(is_final, struct("step", "text")))
    return pieces.groupBy(*_PART_KEY, "turn", "message").agg(
        coalesce(
            max_by("role", when(col("role").isNotNull(), col("step"))), lit("")
        ).alias("role"),
        array_join(sort_array(collect_list("piece"))["text"], "").alias("text"),
    )


def _assign_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """The events of a known kind, each with the `part` of its conversation."""
    known = events.filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE))
    part = call_function("div", col("turn").cast("long"), lit(turns_per_part)).alias(
        "part"
    )
    return known.select("conv_id", part, "turn", "seq", "kind", "role", "text")


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the result of `fold_events`, without a further shuffle.

    Returns one row per part: `conv_id`, `part`, `n_turns`, the formatted `text`, and `loss_spans`, the half-open
    character ranges of that text to train on. They cover the escaped text of each turn with a trained role.
    """
    ending = template.closing + "\n"
    turns = with_computed(
        messages,
        {"header": template.header(col("role")), "body": template.escape(col("text"))},
    )
    so_far = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(length("header") + length("body") + len(ending)).over(so_far) - len(
        ending
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    written = struct("end", concat("header", "body", lit(ending)).alias("text"))
    return (
        turns.withColumn("end", end)
        .groupBy(*_PART_KEY)
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list(written))["text"], "").alias("text"),
            sort_array(
                collect_list(when(col("role").isin(*template.trained_roles), span))
            ).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Fold an event log into its final messages and format them. An empty log gives no rows.

    Returns the rows of `render`, each with the `n_parts` of its conversation; where that is 1, the row is all of it.
    The parts are counted without their texts, and the list of longer conversations is broadcast if it measures small.
    """
    # Unlike a null id, a struct that holds one equals itself in a join.
    conversation = struct("conv_id").alias("conversation")
    counts = (
        _assign_parts(events, turns_per_part)
        .select(conversation, "part")
        .distinct()
        .groupBy("conversation")
        .count()
    )
    longer = broadcast_if_small(materialize(counts.filter("count > 1")))
    parts = render_messages(reconstruct_messages(events, turns_per_part), template)
    counted = lookup(parts.select("*", conversation), longer, "conversation")
    return counted.select(*parts.columns, nvl("count", lit(1)).alias("n_parts"))


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit the result of `format_conversations` from its text and mask, for comparison with the source of the log.

    Returns per conversation `n_turns`, `turns_sha256` over role, line feed, text, line feed of every turn,
    `loss_chars` and `loss_sha256` of the unescaped text under the mask, and `formatted_chars`. Parts are parsed where
    they lie, and a conversation of one part is digested there too. A SHA-256 cannot be taken in pieces, so this audit
    joins the text of each longer conversation in one row.
    """
    formatted = col("text")
    is_whole = col("n_parts") == 1
    parsed = with_computed(
        parts,
        {
            "turns": template.parse(formatted),
            "loss": template.loss_text(formatted, col("loss_spans")),
        },
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )

    def sent(text: Column) -> Column:
        return when(is_whole, sha2(text, 256)).otherwise(text)

    def digest(pieces: str) -> Column:
        received = array_join(pieces, "")
        return when(is_whole, received).otherwise(sha2(received, 256))

    piece = struct(
        "part",
        sent(array_join(lines, "")).alias("plain"),
        sent(col("loss")).alias("loss"),
    )
    whole = parsed.groupBy("conv_id", "n_parts").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(length("loss")).alias("loss_chars"),
        F.sum(length(formatted)).alias("formatted_chars"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        digest("pieces.plain").alias("turns_sha256"),
        "loss_chars",
        digest("pieces.loss").alias("loss_sha256"),
        "formatted_chars",
    )
