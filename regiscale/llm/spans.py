"""Column expressions for finding text spans by regex, formatting them and redacting them.

A span is a struct of ``kind``, ``start`` and ``end``, with zero-based code point offsets and an exclusive end. All
expressions are evaluated per row in the JVM, in near-linear time regardless of how many spans a text has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under ``combine``, doubling the stride at each step."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return bind_once(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, step
        ),
    )


def pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
    last_group: int = 0,
) -> Column:
    """Return spans for the leftmost non-overlapping matches of ``pattern`` that satisfy ``predicate``.

    Null text yields an empty array. If the pattern ends with a capture group, ``last_group`` narrows each match to that
    group. A rejected match still consumes its text.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: bind_once(
                extract_group(match), lambda group: build_span(group, end)
            ),
        )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        )

    def extract_group(match: Column) -> Column:
        return F.regexp_extract(match, pattern, last_group) if last_group else match

    def build_span(group: Column, end: Column) -> Column:
        span = F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(group)).alias("start"),
            end.alias("end"),
        )
        return F.when(predicate(group), span) if predicate else span

    return F.coalesce(
        bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches),
        F.array().cast(SPANS_SCHEMA),
    )


def sort_spans(spans: Column, kinds: Sequence[str], kind_first: bool = False) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``. ``kind_first`` swaps the two sort keys."""

    def with_sort_key(span: Column) -> Column:
        sort_key = [span.start, F.array_position(F.lit(list(kinds)), span.kind)]
        first, second = reversed(sort_key) if kind_first else sort_key
        return F.struct(
            first.alias("first"), second.alias("second"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def drop_contained_spans(spans: Column, other_spans: Column) -> Column:
    """Drop spans that are fully contained in a single span of ``other_spans``. ``spans`` must not overlap each other."""

    def tag_spans(array: Column, is_own: bool) -> Column:
        return F.transform(
            array,
            lambda span: F.struct(
                span.start, F.lit(is_own).alias("is_own"), span.alias("span")
            ),
        )

    def filter_uncontained(merged: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(
                merged, lambda entry: F.when(entry.is_own, 0).otherwise(entry.span.end)
            ),
            F.greatest,
        )
        uncontained = F.zip_with(
            merged,
            max_ends,
            lambda entry, max_end: F.when(entry.span.end > max_end, entry.span),
        )
        return F.filter(uncontained, lambda span: span.isNotNull())

    return bind_once(
        F.sort_array(F.concat(tag_spans(other_spans, False), tag_spans(spans, True))),
        filter_uncontained,
    )


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each group of overlapping spans in ``text`` with the ``placeholder`` for the kind of its first span."""

    def replace_spans(utf32: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = utf32.substr(start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES)
            return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

        def build_fragment(span: Column, cursor: Column) -> Column:
            tail = F.when(span.isNull(), slice_text(cursor, F.length(text)))
            return tail.when(
                span.start >= cursor,
                F.concat(slice_text(cursor, span.start), placeholder(span.kind)),
            )

        return F.array_join(
            F.zip_with(
                sorted_spans,
                prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest),
                build_fragment,
            ),
            "",
        )

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    # UTF-32 is fixed-width, so code points can be indexed directly; UTF-8 would be rescanned from the start per slice.
    redacted = bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            F.sort_array(by_start), lambda array: replace_spans(utf32, array)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
