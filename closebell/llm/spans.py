"""Column expressions for locating and replacing matches in text.

Offsets are zero-based code point indices with exclusive ends. The text is never rescanned per
match, so long texts with many matches remain cheap to process.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prepended before decoding, so a substring's leading zero-width space isn't consumed as a BOM.
BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= step, combine(acc[i - step], x)).otherwise(x),
        )

    def scan_array(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        steps = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
        return F.aggregate(steps, items, scan_step)

    return let(values, scan_array)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each leftmost match's ``start``, ``end`` and ``value``. Matches must be non-empty."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            prefix_scan(strides, lambda acc, x: acc + x),
            matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def running_max_end(spans: Column) -> Column:
    """Return the running maximum ``end`` of spans sorted by start, with a leading 0."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            fragment = F.concat(
                slice_text(max_ends[i], span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= max_ends[i], fragment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    # UTF-32 is fixed-width, so substrings can be sliced without scanning from the start.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_end(spans), lambda max_ends: rebuild_text(utf32_text, max_ends)
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
