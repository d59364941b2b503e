"""Text counts and ratios computed with native Spark expressions, without Python UDFs or shuffles.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return, the
characters that `\\s` matches in Spark regular expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quaywatch.llm.corpus import sanitise_text, with_struct_fields

REPEAT_WINDOW = 5

# The characters that count as symbols.
_SYMBOLS = "#*$%&|<>"

# Each ratio's numerator and denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

# Input features for the quality models.
FEATURES = (*_RATIOS, "n_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it per lambda element."""
    return transform(array(value), body)[0]


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text."""
    window_count = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))

    def map_windows(func: Callable[[list[Column], Column], Column]) -> Column:
        return transform(
            F.slice(words, 1, window_count),
            lambda _, start: func(
                [words[start + i] for i in range(REPEAT_WINDOW)], start
            ),
        )

    def to_window_struct(window: list[Column], start: Column) -> Column:
        return struct(concat_ws(" ", *window).alias("words"), start.alias("at"))

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_windows, index + offset)["words"] for offset in (-1, 1)
            )
            return window["words"].isin(*neighbours)

        starts = F.filter(sorted_windows, is_duplicate)["at"]
        spans = transform(
            starts, lambda start: sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return size(array_distinct(flatten(spans)))

    # If all hashes are distinct then no window repeats, so most texts skip the sort.
    hashes = array_distinct(map_windows(lambda window, _: xxhash64(*window)))
    exact_count = _let(sort_array(map_windows(to_window_struct)), count_covered_words)
    return when(size(hashes) == window_count, 0).otherwise(exact_count)


def _compute_counts(parts: Column) -> Column:
    lines = parts["lines"]
    filtered_text = parts["unusual"]

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(filtered_text, _SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": _count_characters(filtered_text, r"\p{Lu}"),
            "n_digits": _count_characters(filtered_text, r"\p{Nd}"),
            "n_punctuation": _count_characters(filtered_text, r"\p{P}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _let(parts["words"], build_counts)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts and `FEATURES` for the full `text`, replacing columns with the same names.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    repeated 5-grams, including their first occurrence. All values are 0 for null or blank text.
    """

    def split_text(text: Column) -> Column:
        return struct(
            array_remove(split(text, r"\s+"), "").alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
            # Removing a-z and whitespace leaves little text to scan for each character class.
            regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
        )

    with_counts = with_struct_fields(
        docs, _let(_let(sanitise_text(), split_text), _compute_counts)
    )
    ratios = {name: try_divide(*operands) for name, operands in _RATIOS.items()}
    return with_counts.withColumns(
        {name: zeroifnull(ratio) for name, ratio in ratios.items()}
    )
