"""Column expressions that compute text statistics for quality filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.llm.columns import WORD_PATTERN, let, null_to_empty, words

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for with was on as be by this are from "
    "der die das und zu den von mit ist nicht ein des im auf für "
    "le la les de et un une du en que qui est dans pour sur "
    "el los las y del por con para una es se no"
).split()

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_RUN_PATTERN = r"\p{Punct}(?:\p{Punct}+|(?<!\S.)(?!\S))"
_SENTENCE_TERMINATORS = list(".!?\"'”»。")


def text_signals(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All are 0 for a null or empty text.

    * ``n_words``, ``n_distinct_words``, ``word_chars``: words, distinct words and code points in
      words.
    * ``n_symbols``: characters among ``#*$%&|<>``.
    * ``n_capitals``: upper-case letters.
    * ``n_odd_marks``: runs of consecutive punctuation marks, and standalone marks.
    * ``n_stop_words``: distinct ``STOP_WORDS`` that occur.
    * ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and
      ``n_closed_lines`` end with terminal punctuation.
    * ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        terminated_lines = F.filter(
            lines, lambda line: _last_character(line).isin(_SENTENCE_TERMINATORS)
        )
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(_SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_odd_marks": count_matches(_PUNCTUATION_RUN_PATTERN),
            "n_stop_words": F.size(F.array_intersect(words, F.lit(STOP_WORDS))),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(terminated_lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    return let(
        words(text),
        lambda word_array: let(
            lines, lambda line_array: build_signals(word_array, line_array)
        ),
    )


def _last_character(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-gram strings are built and sorted only if two n-gram hashes match, which is rare in prose.
    """
    num_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def build_ngram(start: Column) -> Column:
        ngram = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    ngrams = F.sort_array(F.transform(F.sequence(F.lit(1), num_ngrams), build_ngram))
    return (
        F.when(num_ngrams < 2, 0)
        .when(
            F.size(F.array_distinct(F.slice(_window_hashes(words), 1, num_ngrams)))
            == num_ngrams,
            0,
        )
        .otherwise(let(let(ngrams, find_duplicate_starts), count_covered_words))
    )


def _window_hashes(words: Column) -> Column:
    """Hash each 8-word window by combining pairs of hashes into 2-, 4- and then 8-gram hashes."""

    def double_width(hashes: Column, width: int) -> Column:
        def combine_pairs(left_hashes: Column) -> Column:
            right_hashes = F.slice(left_hashes, width + 1, F.size(left_hashes))
            return F.zip_with(
                left_hashes,
                right_hashes,
                lambda a, b: F.shiftleft(a, width).bitwiseXOR(b),
            )

        return let(hashes, combine_pairs)

    return reduce(
        double_width, (1, 2, 4), F.transform(words, lambda word: F.xxhash64(word))
    )
