"""Format conversations as training windows that fit a token budget, using only built-in DataFrame functions.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Prefix sums of token counts determine where
a window ends, always on a turn boundary. Later windows start with the system turn and some overlapping
history; the loss mask excludes both, so every assistant message is a training target exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from daywatch.llm.texts import sanitize_text, word_count
from daywatch.operators.ordering import with_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn template overhead: the two markers, the role and the newline after it.
TEMPLATE_TOKENS = 4

# Applied in order to escape and in reverse to unescape. Escaped text has no `<|` that could start a special token.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_TURN_ORDER = ["turn IS NULL", "turn", "role", "text"]


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window: `tokens` in total, with history capped at `history_tokens` and `history_turns`.

    Conversations are packed in sections of `section_turns` turns, each of which starts a new window,
    so that a very long conversation can be split across tasks.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be at least 0 and below section_turns")


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))


def _render_turn(
    role: Column, text: Column, n_tokens: Column, index: Column, end: Column
) -> Column:
    """Build the struct for a rendered turn; `end` is the cumulative token count up to and including it."""
    return struct(
        index.cast("long").alias("index"),
        (end - n_tokens).alias("start"),
        end.alias("end"),
        (role == "assistant").alias("is_target"),
        concat(lit(TURN_START), _escape(role, _ROLE_ESCAPES), lit("\n")).alias("head"),
        _escape(text, _TEXT_ESCAPES).alias("body"),
    )


def _split_into_sections(
    conversations_df: DataFrame,
    budget: WindowBudget,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return each section's `turns` and optional `system` turn. The first `lent` turns overlap the previous section."""
    turns_df = conversations_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    cumulative_df = with_running_totals(
        turns_df.withColumn(
            "tokens", count_tokens(col("text")).cast("long") + TEMPLATE_TOKENS
        ),
        ["conv_id"],
        _TURN_ORDER,
        sums={"position": "1L", "tokens_so_far": "tokens"},
        minima={"opening": f"struct({', '.join(_TURN_ORDER)}, tokens)"},
    )
    index = col("position") - 1
    first_turn = col("opening")
    own_section, last_section = (
        floor(pos / budget.section_turns)
        for pos in (index, index + budget.history_turns)
    )
    system_turn = _render_turn(
        first_turn["role"],
        first_turn["text"],
        first_turn["tokens"],
        lit(0),
        first_turn["tokens"],
    )
    exploded_df = cumulative_df.select(
        "conv_id",
        own_section.alias("own"),
        _render_turn(
            col("role"), col("text"), col("tokens"), index, col("tokens_so_far")
        ).alias("turn"),
        when(
            (first_turn["role"] == "system") & (index % budget.section_turns == 0),
            system_turn,
        ).alias("system"),
        explode(sequence(own_section, last_section)).alias("section"),
    )
    sections_df = exploded_df.groupBy("conv_id", "section").agg(
        sort_array(collect_list("turn")).alias("turns"),
        count_if(col("own") != col("section")).cast("int").alias("lent"),
        collect_list("system").alias("system"),
    )
    return sections_df.filter(col("lent") < size("turns"))


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Compute a section's windows as the indices in `turns` of each one's first history turn and first new turn."""
    turns = col("turns")
    system_tokens = coalesce(get("system", 0)["end"], lit(0))

    def fits_budget(start: Column, last: Column) -> Column:
        system_overhead = when(turns[start]["index"] > 0, system_tokens).otherwise(0)
        return (
            system_overhead + turns[last]["end"] - turns[start]["start"]
            <= budget.tokens
        )

    def start_window(first: Column) -> Column:
        def history_fits(start: Column) -> Column:
            return fits_budget(start, first) & (
                turns[first]["start"] - turns[start]["start"] <= budget.history_tokens
            )

        valid_starts = F.filter(
            sequence(greatest(first - budget.history_turns, lit(0)), first),
            history_fits,
        )
        return struct(
            coalesce(array_min(valid_starts), first).alias("since"),
            first.alias("first"),
        )

    def add_turn(spans: Column, pos: Column) -> Column:
        follows_system = (turns[pos]["index"] == 1) & (system_tokens > 0)
        extends_window = (size(spans) > 0) & (
            follows_system | fits_budget(try_element_at(spans, lit(-1))["since"], pos)
        )
        return when(extends_window, spans).otherwise(
            concat(spans, array(start_window(pos)))
        )

    empty_spans = array().cast("array<struct<since: int, first: int>>")
    return aggregate(sequence("lent", size(turns) - 1), empty_spans, add_turn)


def _select_window_turns(span: Column, following: Column) -> Column:
    turns = col("turns")
    end = coalesce(following["first"], size("turns"))
    system_prefix = F.filter("system", lambda _: turns[span["since"]]["index"] > 0)
    window_turns = concat(
        system_prefix, F.slice(turns, span["since"] + 1, end - span["since"])
    )
    return struct(
        turns[span["first"]]["index"].alias("first_turn"), window_turns.alias("turns")
    )


def _accumulate_loss_spans(state: Column, turn: Column) -> Column:
    """Add one turn to the accumulator of total characters, repeated characters and loss spans."""
    is_new = turn["index"] >= col("first_turn")
    body_span = struct(
        (state["chars"] + length(turn["head"])).alias("start"),
        length(turn["body"]).alias("length"),
    )
    end = body_span["start"] + body_span["length"] + len(TURN_END)
    loss_spans = when(
        is_new & turn["is_target"], concat(state["loss"], array(body_span))
    ).otherwise(state["loss"])
    repeated_chars = when(is_new, state["repeated"]).otherwise(end)
    return struct(
        end.alias("chars"), repeated_chars.alias("repeated"), loss_spans.alias("loss")
    )


def format_conversations(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Format `conversations_df` (conv_id, turn, role, text) as training windows, one per row.

    Returns conv_id, first_turn (zero-based index of the first new turn), text, repeated_chars (length
    of the repeated system turn and history), loss_spans (zero-based start and length, in characters,
    of each new assistant message), n_tokens and over_budget. Turns are never truncated: one that does
    not fit alongside the system turn gets its own window, flagged `over_budget`. The system turn is
    the first turn, if its role is `system`. `count_tokens` returns the token count of a text column.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text; duplicate rows are separate
    turns. A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    other columns are ignored. An empty input yields no windows.
    """
    packed_df = _split_into_sections(conversations_df, budget, count_tokens).withColumn(
        "spans", _compute_window_spans(budget)
    )
    next_spans = F.slice("spans", 2, size("spans"))
    windows_df = packed_df.select(
        "conv_id", inline_outer(zip_with("spans", next_spans, _select_window_turns))
    )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(
        lit(0).alias("chars"), lit(0).alias("repeated"), empty_spans.alias("loss")
    )
    rendered_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    n_tokens = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows_df.withColumns(
        {
            "layout": aggregate("turns", initial_state, _accumulate_loss_spans),
            "n_tokens": n_tokens,
        }
    ).select(
        "conv_id",
        "first_turn",
        array_join(rendered_turns, "").alias("text"),
        col("layout.repeated").alias("repeated_chars"),
        col("layout.loss").alias("loss_spans"),
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
    )


def parse_new_turns() -> Column:
    """Parse and unescape the new turns (role, text) in a window's text, skipping the repeated prefix."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(rendered, "\n", 1)
        text = substring(
            rendered,
            length(role) + 2,
            length(rendered) - length(role) - 1 - len(TURN_END),
        )
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    after_first_marker = substr("text", col("repeated_chars") + len(TURN_START) + 1)
    return transform(split(after_first_marker, rf"\Q{TURN_START}\E"), parse_turn)


def extract_loss_texts() -> Column:
    """Extract and unescape the text of each loss span in a window."""
    return transform(
        "loss_spans",
        lambda span: _unescape(
            substring("text", span["start"] + 1, span["length"]), _TEXT_ESCAPES
        ),
    )


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Reconstruct and hash each conversation, to audit that no turn or target was lost, changed or duplicated.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn), loss_chars,
    loss_sha256, formatted_chars and n_windows. Hashing requires collecting each conversation into a single row.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_window = struct(
        "first_turn",
        array_join(lines, "").alias("lines"),
        array_join(extract_loss_texts(), "").alias("loss"),
    )
    conversations_df = (
        windows_df.withColumn("turns", parse_new_turns())
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(parsed_window)).alias("read"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    loss_text = array_join("read.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("read.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("read").alias("n_windows"),
    )
