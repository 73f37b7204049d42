"""Render conversations for training, and prove that they parse back. Only built-in functions run.

A template defines the grammar

    conversation := turn*
    turn         := opening text closing  |  other_opening role separator text other_closing

where no text or role holds a control string. A turn is first rendered as it is and parsed again. If that does not
recover it, its content is escaped: a backslash goes after the first character of each control string, and one more into
what already looks escaped. ``[INST]`` thus becomes ``[\\INST]``, and other backslashes stay as they are. The assembled
conversation is parsed once more and compared with its source, so nothing that reads back differently is ever returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    isnull,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carestrata.llm.columns import bind_once
from carestrata.operators.joins import join_lookup


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked.

    Attributes:
        controls: the strings that content must not hold.
        roles: the opening and closing of the turns of each role that has its own.
        other: the opening, separator and closing of any other role's turns, which spell the role out.
    """

    controls: Sequence[str]
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        """These rules make one escape enough for any content."""
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for one, other in product(self.controls, repeat=2):
            tails = (one[start:] for start in range(one == other, len(one)))
            if any(tail.startswith(other) or other.startswith(tail) for tail in tails):
                raise ValueError(
                    f"The control strings {one!r} and {other!r} can overlap."
                )
        marks = [*self.other, *(mark for pair in self.roles.values() for mark in pair)]
        if not all(mark.startswith(tuple(self.controls)) for mark in marks):
            raise ValueError(
                "Every opening, separator and closing must start with a control string."
            )
        if len({opening for opening, _ in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening of its own.")

    def opening(self, role: Column) -> Column:
        spelt_out = concat(lit(self.other[0]), role, lit(self.other[1]))
        return _case_when(
            role,
            {name: opening for name, (opening, _) in self.roles.items()},
            spelt_out,
        )

    def closing(self, opening: Column) -> Column:
        return _case_when(opening, dict(self.roles.values()), lit(self.other[2]))

    def render(self, opening: Column, text: Column) -> Column:
        return concat(opening, text, self.closing(opening))

    def escape(self, text: Column) -> Column:
        starts = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join(starts), r"$0\\")

    def unescape(self, text: Column) -> Column:
        places = (
            rf"(?<={re.escape(control[0])}\\)(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\(?:{'|'.join(places)})", "")

    def parse(self, formatted: Column) -> Column:
        """The unescaped ``role`` and ``text`` of each turn, or null if the grammar does not allow the string."""
        initials = re.escape("".join(sorted({control[0] for control in self.controls})))
        # Possessive loops neither backtrack nor use the stack, so texts of any length are safe.
        content = f"[^{initials}]*+(?:(?!{_build_alternation_regex(self.controls)})[{initials}][^{initials}]*+)*+"
        openings = {opening: role for role, (opening, _) in self.roles.items()}
        spelt_out = re.escape(self.other[0]) + content + re.escape(self.other[1])
        closings = _build_alternation_regex(
            [self.other[2], *(closing for _, closing in self.roles.values())]
        )
        turn = lit(
            rf"\G({spelt_out}|{_build_alternation_regex(openings)})({content})(?:{closings})"
        )

        def recover(piece: Column) -> Column:
            opening = piece["opening"]
            marks = len(self.other[0]) + len(self.other[1])
            spelt = self.unescape(
                opening.substr(lit(len(self.other[0]) + 1), F.length(opening) - marks)
            )
            return struct(
                _case_when(opening, openings, spelt).alias("role"),
                self.unescape(piece["text"]).alias("text"),
            )

        def if_complete(pieces: Column) -> Column:
            return when(self.join(pieces) == formatted, transform(pieces, recover))

        groups = [regexp_extract_all(formatted, turn, group) for group in (1, 2)]
        return bind_once(zip_with(*groups, _segment_struct), if_complete)

    def join(self, pieces: Column) -> Column:
        """The string of an array of ``opening`` and ``text``."""
        return array_join(
            transform(
                pieces, lambda piece: self.render(piece["opening"], piece["text"])
            ),
            "",
        )


INSTRUCTION_TAGS = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("<s>[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "</s>"),
)

CHATML = ChatTemplate(
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    roles={
        role: (f"<|im_start|>{role}\n", "<|im_end|>\n")
        for role in ("system", "user", "assistant", "tool")
    },
    other=("<|im_start|>", "<|im_sep|>", "<|im_end|>\n"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TAGS,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``formatted``, ``n_escaped`` (turns) and ``loss_spans``: the ``start`` (from 0) and
    ``length`` in code points of each text of the trained roles. A part covers ``turns_per_part`` turn numbers, so an
    endless conversation is spread over many tasks; its parts in order make up its string.

    A null role or text is empty. Turns without a number come last, in the part that is null. Equal numbers are ordered
    by role and text, and repeated rows all stay. Null ids are one conversation. Texts of any length stay whole, other
    columns are ignored, and an empty table gives no rows.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    source = struct(role.alias("role"), text.alias("text"))
    conflicts = ~template.parse(
        template.render(template.opening(role), text)
    ).eqNullSafe(array(source))
    checked = turns.select(
        "conv_id",
        col("turn").cast("long"),
        source.alias("source"),
        conflicts.alias("escaped"),
    )

    def safe(name: str) -> Column:
        return when(col("escaped"), template.escape(col("source")[name])).otherwise(
            col("source")[name]
        )

    piece = struct(
        "turn",
        "source.role",
        safe("text").alias("text"),
        template.opening(safe("role")).alias("opening"),
        "escaped",
        xxhash64("source").alias("source_hash"),
    )
    parts = checked.groupBy(
        "conv_id", expr(f"turn DIV {int(turns_per_part)}").alias("part")
    )
    pieces = col("pieces")

    def verified(formatted: Column) -> Column:
        recovered = transform(template.parse(formatted), lambda turn: xxhash64(turn))
        complaint = concat_ws(
            " ", lit("The template cannot represent conversation"), "conv_id"
        )
        return when(recovered == pieces["source_hash"], formatted).otherwise(
            raise_error(complaint)
        )

    return parts.agg(sort_array(collect_list(piece)).alias("pieces")).select(
        "conv_id",
        "part",
        bind_once(template.join(pieces), verified).alias("formatted"),
        size(F.filter(pieces, lambda one: one["escaped"])).alias("n_escaped"),
        _compute_loss_spans(pieces, template, trained_roles).alias("loss_spans"),
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TAGS
) -> DataFrame:
    """What the output of ``format_conversations`` says, read from its strings and spans alone, for an audit.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256``, over role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text under the loss spans; and ``formatted_chars``. SHA-256
    cannot be computed in parts, so here the text of one conversation has to fit in one task. Only conversations of
    several parts have their text shuffled for that; the others are digested where they are.
    """
    text = col("formatted")
    turns = col("turns")
    reading = col("reading")
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    trained = transform(
        "loss_spans",
        lambda span: template.unescape(text.substr(span["start"] + 1, span["length"])),
    )
    read = struct(
        isnull("part").alias("last"),
        "part",
        array_join(lines, "").alias("transcript"),
        array_join(trained, "").alias("trained"),
    )

    def digests(readings: Column) -> Column:
        transcript, loss = (
            array_join(readings[name], "") for name in ("transcript", "trained")
        )
        return struct(
            sha2(transcript, 256).alias("turns_sha256"),
            F.length(loss).cast("long").alias("loss_chars"),
            sha2(loss, 256).alias("loss_sha256"),
        )

    key = struct("conv_id").alias("key")
    is_whole = isnull("continued")
    continued = (
        formatted.filter("part IS DISTINCT FROM 0")
        .select(key, lit(True).alias("continued"))
        .distinct()
    )
    return (
        join_lookup(
            formatted.select(key, "conv_id", "part", text, "loss_spans"),
            continued,
            ["key"],
        )
        .withColumn("turns", template.parse(text))
        .withColumn("reading", read)
        .groupBy("conv_id")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            F.sum(F.length(text)).alias("formatted_chars"),
            first(when(is_whole, digests(array(reading)))).alias("digests"),
            sort_array(collect_list(when(~is_whole, reading))).alias("readings"),
        )
        .withColumn("digests", coalesce("digests", digests(col("readings"))))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )


def _compute_loss_spans(
    pieces: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        start = state["end"] + F.length(piece["opening"])
        length = F.length(piece["text"])
        with_span = concat(
            state["spans"], array(struct(start.alias("start"), length.alias("length")))
        )
        return struct(
            (start + length + F.length(template.closing(piece["opening"]))).alias(
                "end"
            ),
            when(piece["role"].isin(*trained_roles), with_span)
            .otherwise(state["spans"])
            .alias("spans"),
        )

    nothing = struct(lit(0), array()).cast(
        "struct<end: int, spans: array<struct<start: int, length: int>>>"
    )
    return aggregate(pieces, nothing, advance)["spans"]


def _segment_struct(opening: Column, text: Column) -> Column:
    return struct(opening.alias("opening"), text.alias("text"))


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return (
        "|".join(
            map(
                re.escape,
                sorted(set(strings), key=lambda string: (-len(string), string)),
            )
        )
        or "(?!)"
    )


def _case_when(key: Column, cases: Mapping[str, str], default: Column) -> Column:
    return coalesce(
        *(when(key == case, lit(value)) for case, value in cases.items()), default
    )
