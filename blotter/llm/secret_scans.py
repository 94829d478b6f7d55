"""Detect and redact credentials using regex patterns and Shannon entropy.

All logic uses row-level column expressions, so a scan needs no shuffle and no Python worker.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from blotter.llm.expressions import index_range, let, prefix_scan
from blotter.llm.rows import add_struct_fields, named, text_of


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    Capture group ``value`` must end the match and have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    value: int
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold.

    A run of these characters is flagged if any sliding window reaches ``min_bits`` per character.
    """

    alphabet: str
    min_bits: float

    @property
    def pattern(self) -> str:
        return (
            "[" + "".join(c if c.isalnum() else f"\\{c}" for c in self.alphabet) + "]"
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", value=0, min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", value=0, min_length=16),
)

# Narrowest to widest: hexadecimal, upper-case keys, and base64 (standard and URL-safe).
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 3.0),
    CharacterClass(ascii_uppercase + digits, 3.4),
    CharacterClass(ascii_letters + digits + "+/_-", 3.7),
)
ENTROPY_WINDOW_SIZE = 20

# High-entropy false positives: words, numbers, identifiers or paths made of words,
# UUIDs, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^[A-Z]*+[a-z]*+$",
    r"^[0-9/_+-]++$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[a-zA-Z]?[0-9]{0,8}+(?:[/_+-]|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|x{6}",
    r"(?i)abcdefgh|0123456789",
)

ENTROPY_KIND = "entropy"
_SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, value_start int, bits double>>"


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW_SIZE,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add ``secrets``, an array of ``(kind, start, end, value_start, bits)``.

    Matches of ``patterns`` are leftmost and do not overlap within a kind. Spans of kind ``entropy``
    are runs of a character class in which ``window`` consecutive characters reach the class's
    Shannon entropy threshold; ``bits`` reports the entropy. A run is evaluated against the
    narrowest class that contains it and dropped if it matches ``allow_list``, which never applies
    to matches of ``patterns``. Positions are zero-based code point offsets with an exclusive end.
    The secret value itself begins at ``value_start``.

    Spans are sorted by start, then by pattern order, with entropy spans last. Null and empty texts
    have no spans. Duplicate rows are scanned independently. Empty input gives empty output, and an
    existing ``secrets`` column is overwritten.
    """

    def find_spans(text: Column) -> Column:
        span_arrays = [
            _find_pattern_spans(text, pattern, rank)
            for rank, pattern in enumerate(patterns)
        ]
        for i, char_class in enumerate(classes):
            exclusions = [
                *allow_list,
                *(f"^{narrower.pattern}++$" for narrower in classes[:i]),
            ]
            span_arrays.append(
                _find_entropy_spans(text, char_class, window, exclusions, len(patterns))
            )
        fields = ("kind", "start", "end", "value_start", "bits")
        sorted_spans = sort_array(concat(*span_arrays))
        return transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )

    return add_struct_fields(
        docs, struct(let(text_of(text_column), find_spans).alias("secrets"))
    )


def redact_secrets(
    scanned: DataFrame, *, replacement: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Replace the values found by ``scan_secrets``, merging overlapping or adjacent spans.

    Texts with no secrets, including null texts, are unchanged.
    """
    value_spans = transform(
        "secrets", lambda s: struct(s.value_start.alias("start"), s.end.alias("end"))
    )

    def replace_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return array_join(
                transform(index_range(start, stop), lambda i: characters[i]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            is_new = (i == 0) | (span.start > prev_end)
            return when(
                is_new, concat(slice_text(prev_end, span.start), lit(replacement))
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    def redact(spans: Column) -> Column:
        max_ends = prefix_scan(spans.end, greatest)
        characters = split(text_of(text_column), "")
        return let(
            characters,
            lambda chars: let(max_ends, lambda ends: replace_spans(chars, spans, ends)),
        )

    redacted_text = when(size("secrets") > 0, let(sort_array(value_spans), redact))
    return scanned.withColumn(text_column, redacted_text.otherwise(named(text_column)))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character
    counts. Each step updates the sum incrementally for the incoming and outgoing characters.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            def update(incoming: Column, outgoing: Column) -> Column:
                in_count = acc.counts[incoming]
                out_count = get(acc.counts, outgoing)
                delta = entropy_term(in_count + 1) - entropy_term(in_count)
                delta += coalesce(
                    entropy_term(out_count - 1) - entropy_term(out_count), lit(0.0)
                )
                total = acc.total + when(incoming == outgoing, 0.0).otherwise(delta)
                counts = transform(
                    acc.counts,
                    lambda n, c: n
                    + (c == incoming).cast("int")
                    - (c == outgoing).cast("int"),
                )
                return make_state(
                    counts, total, when(i >= window - 1, least(acc.lowest, total))
                )

            outgoing = coalesce(get(codes, i - window), lit(-1))
            return let(
                codes[i],
                lambda incoming: let(outgoing, lambda out: update(incoming, out)),
            )

        empty_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None)
        )
        initial_state = empty_state.cast(
            "struct<counts array<int>, total double, lowest double>"
        )
        return aggregate(
            index_range(0, size(codes)), initial_state, slide_window
        ).lowest

    codes = transform(split(candidate, ""), lambda c: position(c, lit(alphabet)) - 1)
    return F.round(log2(lit(window)) - let(codes, find_min_total) / window, 9)


def _find_pattern_spans(
    text: Column, secret_pattern: SecretPattern, rank: int
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        length = F.length(
            regexp_extract(match, secret_pattern.pattern, secret_pattern.value)
        )
        span = _build_span(
            match, end, rank, secret_pattern.kind, end - length, lit(None)
        )
        return when(length >= secret_pattern.min_length, span)

    return _map_regex_matches(text, secret_pattern.pattern, to_span)


def _find_entropy_spans(
    text: Column,
    char_class: CharacterClass,
    window: int,
    exclusions: Sequence[str],
    rank: int,
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        def apply_threshold(bits: Column) -> Column:
            span = _build_span(
                match, end, rank, ENTROPY_KIND, end - F.length(match), bits
            )
            return when(bits >= char_class.min_bits, span)

        is_excluded = match.rlike(
            "|".join(f"(?:{pattern})" for pattern in exclusions) or "(?!)"
        )
        return when(
            ~is_excluded,
            let(
                max_window_entropy(match, char_class.alphabet, window), apply_threshold
            ),
        )

    return _map_regex_matches(
        text, f"(?<!{char_class.pattern}){char_class.pattern}{{{window},}}", to_span
    )


def _build_span(
    match: Column, end: Column, rank: int, kind: str, value_start: Column, bits: Column
) -> Column:
    return struct(
        end - F.length(match),
        lit(rank),
        end,
        lit(kind),
        value_start,
        bits.cast("double"),
    )


def _map_regex_matches(
    text: Column, pattern: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span(match, end)`` to every regex match and drop null results.

    Spark returns matches without positions, so end offsets are computed as cumulative sums of gap
    and match lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), to_span)
        return when(
            size(matches) > 0, array_compact(spans).cast(_SPANS_SCHEMA)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
