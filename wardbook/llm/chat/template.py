"""Format conversations as text that can be parsed back into turns losslessly."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import ColumnOrName, as_column, alias_columns

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of a marker, as in `<\/turn>`. This prevents their content from being parsed as another turn.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in astuple(self):
            self_overlaps = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or self_overlaps:
                raise ValueError(
                    f"{marker!r} is no marker: one has at least two characters, none of them a"
                    " backslash, and doesn't end as it begins"
                )

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.opening), _escape(role, astuple(self)), F.lit(self.separator)
        )

    def body(self, text: Column) -> Column:
        return _escape(text, [self.opening, self.closing])

    @property
    def footer(self) -> str:
        return self.closing + "\n"

    def parse(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into an array of turns, each with a `role` and `text`."""
        turn_pattern = F.lit(
            "(?s)" + "(.*?)".join(map(_quote_regex, astuple(self))) + r"\n"
        )
        roles, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: F.struct(
                *alias_columns(role=_unescape(role), text=_unescape(text))
            ),
        )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `position` and `turns` as `conv_id`, `part`, `text`, `loss_spans`.

    Rows within a conversation are ordered by `position`, nulls last, with ties broken by `turns`.
    Duplicate rows are preserved, rows without turns are skipped, and rows with a null id form one
    conversation. `loss_spans` holds the zero-based `start` and the `length`, in code points, of
    each text whose role is in `trained_roles`.

    A conversation produces one row unless it has more than `turns_per_part` turns or its positions
    cross a multiple of that value. It is then split into parts that are formatted by separate
    tasks; concatenate them in `part` order to get the full conversation.
    """
    bucketed = records.select(
        "conv_id",
        F.coalesce(F.expr(f"position DIV {turns_per_part}"), F.lit(2**63 - 1)).alias(
            "stretch"
        ),
        "position",
        "turns",
    )
    bucket_window = Window.partitionBy("conv_id", "stretch")
    preceding = bucket_window.orderBy("position", "turns").rowsBetween(
        Window.unboundedPreceding, -1
    )
    turn_offset = F.coalesce(F.sum(F.array_size("turns")).over(preceding), F.lit(0))
    role, text = (
        F.coalesce(F.col("col")[name], F.lit("")) for name in ("role", "text")
    )
    formatted_turns = (
        bucketed.withColumn("before", turn_offset)
        .select("conv_id", "stretch", "before", F.posexplode("turns"))
        .select(
            "conv_id",
            "stretch",
            F.expr(f"(before + pos) DIV {turns_per_part} AS piece"),
            F.expr("before + pos AS number"),
            *alias_columns(header=template.header(role), body=template.body(text)),
            role.isin(*trained_roles).alias("is_trained"),
        )
    )

    part_keys = ["conv_id", "stretch", "piece"]
    tail_len = F.length("body") + len(template.footer)
    turn_end = F.sum(F.length("header") + tail_len).over(
        Window.partitionBy(*part_keys).orderBy("number")
    )
    span = F.struct(
        *alias_columns(start=turn_end - tail_len, length=F.length("body").cast("long"))
    )
    turn = F.struct(
        "number",
        F.concat("header", "body", F.lit(template.footer)).alias("text"),
        F.when(F.col("is_trained"), span).alias("span"),
    )
    parts = formatted_turns.select(*part_keys, turn.alias("turn")).groupBy(*part_keys)
    return parts.agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id",
        F.struct("stretch", "piece").alias("part"),
        F.array_join("turns.text", "").alias("text"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def extract_trained_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return as_column(formatted).substr(span["start"] + 1, span["length"])

    return _unescape(F.array_join(F.transform(loss_spans, extract_span), ""))


def _escape(text: Column, markers: Sequence[str]) -> Column:
    second_char_patterns = (
        f"{_quote_regex(marker[1])}(?<={_quote_regex(marker[:2])})(?={_quote_regex(marker[2:])})"
        for marker in markers
    )
    return F.regexp_replace(text, "|".join([r"\\", *second_char_patterns]), r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
