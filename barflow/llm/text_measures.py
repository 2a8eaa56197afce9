"""Text quality measures, as SQL expressions over a text and its words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barflow.llm.expressions import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return bind_once(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(array_distinct(lines)),
    )


def count_repeated_words(words: Column, window_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by any window of ``window_size`` words that occurs more than once.

    Most texts have no duplicate window hashes and short-circuit to 0. For the rest, the windows
    themselves are sorted and compared, so hash collisions cannot affect the count.
    """

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda window_hash, start: struct(
                window_hash.alias("hash"),
                concat_ws(
                    " ", *[words[start + offset] for offset in range(window_size)]
                ).alias("words"),
                start.alias("start"),
            ),
        )
        duplicate_starts = bind_once(sort_array(windows), _duplicate_window_starts)
        n_covered = bind_once(
            duplicate_starts, lambda starts: _count_covered_words(starts, window_size)
        )
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    return when(
        F.size(words) > window_size,
        bind_once(_window_hashes(words, window_size), count_from_hashes),
    ).otherwise(0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _window_hashes(items: Column, window_size: int, words_per_item: int = 1) -> Column:
    """Hash each sliding window, doubling the number of words covered by a hash on each pass."""
    step = min(words_per_item, window_size - words_per_item)
    size = F.size(items) - step
    combined = zip_with(
        F.slice(items, 1, size),
        F.slice(items, step + 1, size),
        lambda left, right: xxhash64(left, right),
    )
    if words_per_item + step == window_size:
        return combined
    return bind_once(
        combined,
        lambda hashes: _window_hashes(hashes, window_size, words_per_item + step),
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(ordered, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column, window_size: int) -> Column:
    non_overlapping_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(window_size)),
    )
    return aggregate(non_overlapping_lengths, lit(0), lambda acc, length: acc + length)


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL_PATTERN)),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_lettered_words": lambda text, words: regexp_count(
        text, lit(r"\p{L}[^\x20\x09-\x0D]*")
    ),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: count_repeated_words(words),
}
