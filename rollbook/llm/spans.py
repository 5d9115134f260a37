"""Find and replace text spans using only SQL functions. Offsets are 0-based code points; ends are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_SCAN_STRIDES = [1 << power for power in range(31)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (cumulative sum or maximum) of an integer array.

    Appending one element at a time would copy the result n times. Instead, each pass doubles the stride (Hillis and
    Steele, 1986), which takes O(n log n) steps.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.filter(F.lit(_SCAN_STRIDES), lambda stride: stride < F.size(values)),
            values,
            scan_step,
        )

    return evaluate_once(numbers, scan)


def find_spans(text: Column, pattern: Column) -> Column:
    """Find the leftmost, non-overlapping matches of a pattern, which must not match the empty string.

    Each match is a struct (start, end, value, before, after). The last two fields hold the surrounding context,
    truncated at adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, pattern, 0), build_spans_or_empty)


def drop_spans_overlapping_base(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span. Spans need `start`, `end` and `base`; output order is unspecified.

    Uses a single sweep line: base spans are added at their start, and every other span is checked at its end against
    the maximum end of the base spans added so far.
    """

    def to_sweep_event(span: Column) -> Column:
        position = F.when(span["base"], span["start"]).otherwise(span["end"])
        return F.struct(
            position.alias("place"), span["base"].alias("enters"), span.alias("span")
        )

    def nullify_if_overlapping(span: Column, max_base_end: Column) -> Column:
        return F.when(span["base"] | (max_base_end <= span["start"]), span)

    def sweep(sorted_spans: Column) -> Column:
        base_ends = F.transform(
            sorted_spans, lambda span: F.when(span["base"], span["end"]).otherwise(0)
        )
        return F.array_compact(
            F.zip_with(sorted_spans, _cumulative_max(base_ends), nullify_if_overlapping)
        )

    return evaluate_once(
        F.sort_array(F.transform(spans, to_sweep_event))["span"], sweep
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (kind, start, end) with `[KIND]`. Overlapping spans are merged and take the first one's kind."""

    def rewrite(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(substring(max_ends[i], span["start"]), placeholder),
            )

        suffix = substring(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        ends = F.array_prepend(_cumulative_max(sorted_spans["end"]), 0)
        return evaluate_once(
            ends,
            lambda max_ends: evaluate_once(
                F.split(text, ""), lambda chars: rewrite(sorted_spans, max_ends, chars)
            ),
        )

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span["end"]).alias("reach"), end, kind)

    return F.when(
        F.size(spans) > 0,
        evaluate_once(F.sort_array(F.transform(spans, to_sort_key)), replace_sorted),
    ).otherwise(text)


def _cumulative_max(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: F.greatest(acc, x))
