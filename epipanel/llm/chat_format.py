"""Format conversations as round-trip-safe training text, using only built-in SQL functions.

The grammar is ``conversation = begin turn*`` and ``turn = opening content closing``, where content contains no control
string. Each turn is rendered verbatim, parsed back and compared with its source. A mismatch means the content
conflicts with the grammar, so stricter escaping is applied until the two match. Ordinary text is never altered.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epipanel.llm.corpus import bind_once, sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings. ``roles`` has the name, opening and closing of each usual role.

    Any other role is written out between the first two strings of ``other_role``; the third closes its turn. To escape
    a control string, its first character is written as a numeric character reference, such as ``&#91;`` for ``[``.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "a control string must not be empty or start with a character that escapes are made of"
            )
        if sum(
            inner in outer for inner in self.controls for outer in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may contain another")
        if len({self.other_role[0], *(opening for _, opening, _ in self.roles)}) <= len(
            self.roles
        ):
            raise ValueError("each role needs an opening of its own")

    @property
    def controls(self) -> list[str]:
        delimiters = (delimiter for _, *pair in self.roles for delimiter in pair)
        return list(dict.fromkeys((self.begin, *delimiters, *self.other_role)))

    @property
    def escapes(self) -> dict[str, str]:
        """Mapping from each escapable character to its escape sequence, ampersand first."""
        return {
            character: f"&#{ord(character)};"
            for character in ("&", *(control[0] for control in self.controls))
        }


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and ``part``.

    ``formatted`` is the text and ``loss_spans`` the loss mask: the zero-based ``start`` and ``length``, in UTF-8 bytes,
    of the content of each turn by the trained role. ``n_turns`` counts the turns and ``n_escaped`` the escaped ones.
    Every formatted text is parsed again as a final check, and the job fails if it does not match its source.

    By default a row holds a whole conversation. If conversation length is unbounded, set ``turns_per_part``: turn ``t``
    then goes to part ``t div turns_per_part``, and each part is a well-formed text that is assembled independently.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A null role or text is
    treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    gives empty output.
    """
    part = lit(0) if turns_per_part is None else expr(f"turn div {int(turns_per_part)}")
    sanitized_df = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    # Repartition before rendering so the shuffle carries only the source text, not its rendered copy as well.
    rendered_df = (
        sanitized_df.repartition("conv_id", "part")
        .select(
            "*",
            inline(array(_render_round_trip_safe(col("role"), col("text"), template))),
        )
        .withColumn("rendered", concat("opening", "content", "closing"))
        .withColumn("size", octet_length("rendered"))
        .withColumn(
            "end",
            F.sum("size").over(turn_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    start = (
        len(template.begin.encode())
        + col("end")
        - col("size")
        + octet_length("opening")
    )
    span = struct(
        start.cast("int").alias("start"), octet_length("content").alias("length")
    )
    turn = struct("end", "rendered", xxhash64("role", "text").alias("source_hash"))
    conversations_df = rendered_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns"),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
        count("*").alias("n_turns"),
        count_if("escaped").alias("n_escaped"),
    )

    def validate_round_trip(formatted: Column) -> Column:
        parsed_hashes = transform(
            parse_turns(formatted, template), lambda t: xxhash64(t["role"], t["text"])
        )
        error_message = format_string(
            "conversation %s does not parse back into its turns", "conv_id"
        )
        return when(parsed_hashes == col("turns.source_hash"), formatted).otherwise(
            raise_error(error_message)
        )

    formatted = bind_once(
        concat(lit(template.begin), array_join("turns.rendered", "")),
        validate_round_trip,
    )
    return conversations_df.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        "loss_spans",
        "n_turns",
        "n_escaped",
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text into an array of ``(role, text)`` structs.

    Content ends at the first control string. If that is not the turn's closing delimiter, the role is null.
    """
    control_pattern = _regex_alternation(template.controls)
    role_prefix, role_suffix, other_closing = template.other_role
    opening_pattern = _regex_alternation([opening for _, opening, _ in template.roles])
    # Only characters that can start a control string need a lookahead, and possessive quantifiers avoid backtracking.
    content_pattern = (
        f"(?:[^{re.escape(''.join(template.escapes))}]++|(?!{control_pattern}).)*+"
    )
    up_to_control = rf"({content_pattern})({control_pattern}|\z)"
    turn_pattern = f"(?s)(?:({opening_pattern})|{re.escape(role_prefix)}{up_to_control}){up_to_control}"

    def parse_turn(turn: Column) -> Column:
        opening, name, after_name, content, closing = (
            regexp_extract(turn, turn_pattern, group) for group in range(1, 6)
        )
        standard_role = bind_once(
            concat(opening, closing),
            lambda delimiters: _role_from_delimiters(delimiters, template),
        )
        other_role = when(
            (after_name == role_suffix) & (closing == other_closing),
            unescape(name, template),
        )
        return struct(
            coalesce(standard_role, other_role).alias("role"),
            unescape(content, template).alias("text"),
        )

    return transform(regexp_extract_all(formatted, lit(turn_pattern), 0), parse_turn)


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(data: Column) -> Column:
        contents = transform(
            loss_spans,
            lambda span: data.substr(span["start"] + 1, span["length"]).cast("string"),
        )
        return array_join(
            transform(contents, lambda content: unescape(content, template)), ""
        )

    return bind_once(formatted.cast("binary"), concat_spans)


def unescape(content: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Replace the escape sequences in a turn's content with the original characters."""
    return _apply_replacements(
        content,
        [
            (escape, character)
            for character, escape in reversed(template.escapes.items())
        ],
    )


def _render_round_trip_safe(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """Render a turn with the first escaping level that round-trips: none, conflicting strings only, or full."""
    escapes = template.escapes
    conflict_escapes = [
        (string, escapes[string[0]] + string[1:])
        for string in (*escapes.values(), *template.controls)
    ]
    expected = array(struct(role.alias("role"), text.alias("text")))

    def keep_if_round_trips(turn: Column) -> Column:
        rendered = concat(turn["opening"], turn["content"], turn["closing"])
        return when(parse_turns(rendered, template) == expected, turn)

    def try_render(replacements: list[tuple[str, str]]) -> Column:
        turn = _render_turn(
            role, text, template, lambda value: _apply_replacements(value, replacements)
        )
        return bind_once(
            turn.withField("escaped", lit(bool(replacements))), keep_if_round_trips
        )

    return coalesce(
        try_render([]), try_render(conflict_escapes), try_render(list(escapes.items()))
    )


def _render_turn(
    role: Column,
    text: Column,
    template: ChatTemplate,
    escape: Callable[[Column], Column],
) -> Column:
    role_prefix, role_suffix, other_closing = map(lit, template.other_role)
    opening = coalesce(
        *(when(role == name, delimiter) for name, delimiter, _ in template.roles),
        concat(role_prefix, escape(role), role_suffix),
    )
    closing = coalesce(
        *(when(role == name, delimiter) for name, _, delimiter in template.roles),
        other_closing,
    )
    return struct(
        opening.alias("opening"),
        escape(text).alias("content"),
        closing.alias("closing"),
    )


def _role_from_delimiters(delimiters: Column, template: ChatTemplate) -> Column:
    return coalesce(
        *(
            when(delimiters == opening + closing, name)
            for name, opening, closing in template.roles
        )
    )


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
