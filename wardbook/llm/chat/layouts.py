"""Detect a JSON record's layout from its schema fingerprint and normalise it to chat turns.

A layout declares only which fields hold the roles and texts. It is compiled into Spark expressions
and into a fingerprint for each set of field paths that it accepts.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import alias_columns
from wardbook.llm.support.columns import let, with_struct_fields

# Fields nested deeper than this are treated as a single leaf value. No layout reads that deep.
_MAX_DEPTH = 6


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role, read from the `text` field with `extra` appended if non-empty."""

    role: str
    text: str
    extra: str | None = None
    is_optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path that this turn reads to whether it is required."""
        return {self.text: not self.is_optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        text = _string_at(record, self.text)
        if self.extra:
            extra = _string_at(record, self.extra)
            text = F.concat_ws("\n\n", text, F.when(extra != "", extra))
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.is_optional
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Turns with a role field, read from the array at `within` or, if unset, the record itself.

    A message's text is a string or an array of parts with a `text` field. `roles` maps source role
    names to canonical ones.
    """

    role: str
    text: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        prefix = f"{self.within}[]." if self.within else ""
        text_path = prefix + self.text
        return {
            prefix + self.role: True,
            text_path: False,
            f"{text_path}[].text": False,
        }

    def turns(self, record: Column) -> Column:
        if not self.within:
            return F.array(self._turn_of(record))
        messages = F.try_variant_get(record, f"$.{self.within}", "array<variant>")
        return F.transform(messages, self._turn_of)

    def _turn_of(self, message: Column) -> Column:
        role = _string_at(message, self.role)
        if self.roles:
            role = F.coalesce(F.try_element_at(_constant_map(self.roles), role), role)
        parts = F.try_variant_get(
            message, f"$.{self.text}", "array<struct<text: string>>"
        )
        joined_text = F.array_join(parts["text"], "\n")
        return _build_turn(
            role, F.coalesce(joined_text, _string_at(message, self.text))
        )


Layout = Sequence[Turn | Messages]

_SYSTEM = Turn("system", "system", is_optional=True)

# Layouts commonly used by public chat and instruction datasets.
COMMON_LAYOUTS: Mapping[str, Layout] = {
    "message": [Messages("role", "text")],
    "messages": [_SYSTEM, Messages("role", "content", "messages")],
    "speakers": [
        _SYSTEM,
        Messages(
            "from", "value", "conversations", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "prompt": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
    "question": [_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")],
}


def with_canonical_turns(
    records: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = COMMON_LAYOUTS,
) -> DataFrame:
    """Add each JSON record's detected `layout` and its `turns`, an array of `role` and `text`.

    Fields that no layout reads are ignored. Records that are null, are invalid JSON, lack a
    required field or mix fields from several layouts are kept with null in both columns; use
    `schema_census` to inspect them. A null role or text becomes an empty string. Rows are mapped
    independently, including duplicates. Existing columns with the output names are overwritten.
    """
    known_paths = sorted(
        {path for layout in layouts.values() for path in _layout_paths(layout)}
    )
    layout_by_fingerprint = _constant_map(_layouts_by_fingerprint(layouts))

    def normalise_record(parsed: Column) -> Column:
        def apply_layout(detected_name: Column) -> Column:
            branches = (
                F.when(
                    detected_name == name,
                    F.concat(*(part.turns(parsed) for part in layout)),
                )
                for name, layout in layouts.items()
            )
            return F.struct(
                *alias_columns(layout=detected_name, turns=F.coalesce(*branches))
            )

        paths = F.array_intersect(_field_paths(parsed), F.lit(known_paths))
        return let(
            F.try_element_at(layout_by_fingerprint, _fingerprint(paths)), apply_layout
        )

    return with_struct_fields(
        records, let(F.try_parse_json(record_col), normalise_record)
    )


def schema_census(
    records: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = COMMON_LAYOUTS,
) -> DataFrame:
    """Count `records` by `layout` and full set of field `paths`, with that set's `fingerprint`."""
    mapped = with_canonical_turns(
        records.select(F.col(record_col).alias("record")), layouts=layouts
    )
    paths = _field_paths(F.try_parse_json("record")).alias("paths")
    counts = mapped.select(paths, "layout").groupBy("paths", "layout").count()
    fingerprint = _fingerprint(F.col("paths")).alias("fingerprint")
    return counts.select(
        fingerprint, "paths", "layout", F.col("count").alias("records")
    )


def _field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant, such as `messages[].role`."""

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(*alias_columns(path=path, value=value))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda kv: build_node(F.concat_ws(".", path, kv["key"]), kv["value"]),
            ),
            F.transform(
                items, lambda item: build_node(F.concat_ws("", path, F.lit("[]")), item)
            ),
            F.array(parent),
        )

    nodes = F.array(build_node(F.lit(None).cast("string"), record))
    levels = F.sequence(F.lit(1), F.lit(_MAX_DEPTH))
    leaves = F.aggregate(
        levels, nodes, lambda acc, _: F.flatten(F.transform(acc, expand_node))
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def _fingerprint(sorted_paths: Column) -> Column:
    return F.sha2(F.array_join(sorted_paths, "\n"), 256)


def _layouts_by_fingerprint(layouts: Mapping[str, Layout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for name, layout in layouts.items():
        for paths in _accepted_path_sets(layout):
            fingerprint = hashlib.sha256("\n".join(paths).encode()).hexdigest()
            if names.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"both {names[fingerprint]!r} and {name!r} accept {paths}"
                )
    return names


def _layout_paths(layout: Layout) -> dict[str, bool]:
    return {
        path: required for part in layout for path, required in part.paths().items()
    }


def _accepted_path_sets(layout: Layout) -> Iterator[list[str]]:
    paths = _layout_paths(layout)
    optional_paths = [path for path, required in paths.items() if not required]
    # A role path without a text path means the text is in a field that the layout doesn't read.
    message_path_sets = [
        part.paths().keys() for part in layout if isinstance(part, Messages)
    ]
    for n_absent in range(len(optional_paths) + 1):
        for absent in combinations(optional_paths, n_absent):
            present = paths.keys() - set(absent)
            if all(
                len(present & message_paths) > 1 for message_paths in message_path_sets
            ):
                yield sorted(present)


def _string_at(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        *alias_columns(
            role=F.coalesce(role, F.lit("")), text=F.coalesce(text, F.lit(""))
        )
    )


def _constant_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
