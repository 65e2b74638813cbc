"""Chat formatting by prefix-target expansion: one training example per assistant turn. Runs entirely in the JVM."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from orderloom.operators.ordered import (
    group_sum,
    nulls_last,
    ordered_groups,
    row_number,
    running_sum,
)

# Maximum turns per row. Longer examples are split so that no row holds an entire long conversation.
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These markers and the ``reserved`` strings are control tokens. Any occurrence in a role or text is
    escaped by inserting a backslash after its first character, even if it is already escaped. This
    prevents control token injection, leaves all other text unchanged and is reversible.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "control strings need an opening character that none has inside, and no backslash"
            )
        if any(
            token.startswith(prefix)
            for token, prefix in permutations(self._controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return regexp_replace(text, self._opener, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                self.unescape(substring_index(body, self.text_start, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    @property
    def _opener(self) -> str:
        """A regular expression matching the first character of an escaped or unescaped control token."""
        suffixes_by_char: dict[str, list[str]] = {}
        for token in self._controls:
            suffixes_by_char.setdefault(token[0], []).append(re.escape(token[1:]))
        return "|".join(
            rf"{re.escape(char)}(?=\\*+(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per ``target_role`` turn.

    An example's ``text`` contains that reply and all preceding turns, with a loss span over the reply only.
    Trailing turns with no reply form a final example without a loss span, so no data is dropped; filter
    on ``loss_start`` to exclude it. The output columns are:

    * ``conv_id``, ``example`` (zero-based) and ``is_last`` (true if it contains the whole conversation).
    * ``part`` (zero-based) and ``text``. Concatenating an example's parts in order gives its full text.
    * ``loss_start`` and ``loss_end``: zero-based code point offsets of the escaped reply within this
      part. They are null in earlier parts.

    Turns are sorted by ``turn`` (nulls last), with ties broken by role, then text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. No single task sorts or collects a very long conversation.
    """
    parts = _format_parts(_number_turns(turns, target_role), template, turns_per_part)
    # The boundary is null if the example ends in a later part, in which case it includes this entire part.
    boundary = get("cuts", (col("example") - col("first_example")).cast("int"))
    return parts.withColumn(
        "example", explode(sequence("first_example", "last_example"))
    ).select(
        "conv_id",
        "example",
        (col("example") == col("last_example")).alias("is_last"),
        "part",
        when(boundary.isNull(), col("text"))
        .otherwise(left("text", boundary["end"]))
        .alias("text"),
        boundary["loss_start"].alias("loss_start"),
        boundary["loss_end"].alias("loss_end"),
    )


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in the loss span of an :func:`expand_replies` row, or null if it has no span."""
    return template.unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _number_turns(turns: DataFrame, target_role: str) -> DataFrame:
    """Add each turn's one-based position (``place``), first ``example`` and conversation-level ``n_examples``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalised_turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        (role == target_role).alias("is_reply"),
    )
    reply_count = col("is_reply").cast("int")
    return (
        ordered_groups(
            normalised_turns, ["conv_id"], [*nulls_last("turn"), "role", "text"]
        )
        .measure(
            place=row_number(),
            n_turns=group_sum(lit(1)),
            replies=running_sum(reply_count),
        )
        .measure(n_examples=group_sum(_is_example_end().cast("int")))
        .rows.withColumn("example", col("replies") - reply_count)
    )


def _format_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Build each part's formatted ``text`` and ``cuts``, the end offsets and loss spans of examples ending in it."""
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("place")
    formatted = (
        turns.withColumn("part", floor((col("place") - 1) / turns_per_part))
        .withColumn("text", template.escape(col("text")))
        .withColumn("formatted", concat(header, "text", lit(template.turn_end)))
        .withColumn("end", F.sum(length("formatted")).over(running_window).cast("int"))
    )
    loss_end = when(col("is_reply"), col("end") - len(template.turn_end))
    boundary = struct(
        "end",
        (loss_end - length("text")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    return formatted.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("place", "formatted")))["formatted"], ""
        ).alias("text"),
        sort_array(collect_list(when(_is_example_end(), boundary))).alias("cuts"),
        F.min("example").alias("first_example"),
        (F.max("n_examples") - 1).alias("last_example"),
    )


def _is_example_end() -> Column:
    return col("is_reply") | (col("place") == col("n_turns"))
