"""Text quality signals based on word, symbol and repetition counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from blotter.llm.expressions import index_range, let
from blotter.llm.rows import add_struct_fields, text_of

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"

REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def add_text_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add quality signals for each full text, without a shuffle.

    All counts are 0 for null or empty text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total code points
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: uppercase letters
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    - ``base_failed``: true if there are fewer than 50 words, or more than half are repeated
    """
    return add_struct_fields(docs, let(text_of(text_column), _compute_signals))


def _compute_signals(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))

    def build_counts(segments: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - (size(segments) - 1),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(UPPERCASE_PATTERN)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def count_from_segments(segments: Column) -> Column:
        words = array_remove(segments, "")
        return let(
            words,
            lambda words: let(
                lines, lambda lines: build_counts(segments, words, lines)
            ),
        )

    return let(
        let(split(text, WHITESPACE_PATTERN), count_from_segments), _add_base_failed_flag
    )


def _add_base_failed_flag(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return counts.withField("base_failed", (counts.n_words < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    offsets = range(REPEAT_WINDOW)
    starts = index_range(0, size(words) - (REPEAT_WINDOW - 1))
    ngrams = transform(
        starts, lambda i: concat_ws(" ", *(words[i + k] for k in offsets))
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        positions = transform(
            duplicates, lambda entry: array(*(entry.at + k for k in offsets))
        )
        return size(array_distinct(flatten(positions)))

    def count_from_ngrams(ngrams: Column) -> Column:
        # Sorting makes duplicate n-grams adjacent. Most texts have none and skip the sort.
        indexed = transform(
            ngrams, lambda text, i: struct(text.alias("window"), i.alias("at"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(indexed), count_covered_words)
        )

    return let(ngrams, count_from_ngrams)
