"""Text statistics shared by the quality rules and the quality classifier, in pure Spark SQL.

Words are delimited by ASCII whitespace, lines by line feeds, and lengths are in code points.
All statistics are computed per row, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    concat_ws,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from garoa.llm.corpus import let, text_or_empty

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


def measure(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and these statistics for each row, treating null text as empty.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``.
    - ``n_symbols``, ``n_digits``, ``n_capitals`` and ``n_sentence_ends``.
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end with an ellipsis.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    counts = transform(array(text_or_empty()), _counts)
    # Filters and projections aren't pushed through a generator, so each text is measured only once.
    return docs.select(*passthrough_cols, inline_outer(counts))


def _counts(text: Column) -> Column:
    words = array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def count_lines(predicate: Callable[[Column], Column]) -> Column:
            return size(
                F.filter(lines, lambda line: predicate(btrim(line, lit(" \t\r"))))
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(f"[{SYMBOLS}]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_digits": count_matches("[0-9]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_sentence_ends": count_matches("[.!?]+"),
            "n_lines": size(lines),
            "n_bullet_lines": count_lines(
                lambda line: line.substr(1, 2).isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        all_unique = size(array_distinct(ngrams)) == size(ngrams)
        indexed = transform(
            ngrams, lambda text, i: struct(text.alias("text"), i.alias("at"))
        )
        return when(all_unique, 0).otherwise(
            let(sort_array(indexed), _count_duplicate_window_words)
        )

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(0)


def _count_duplicate_window_words(sorted_ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are adjacent in sorted order."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = get(sorted_ngrams, i - 1)
        next_ngram = get(sorted_ngrams, i + 1)
        return (prev_ngram["text"] == ngram["text"]) | (
            next_ngram["text"] == ngram["text"]
        )

    def build_state(word_count: Column, end: Column) -> Column:
        return struct(word_count.alias("words"), end.alias("end"))

    def update_state(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        return build_state(acc["words"] + end - greatest(start, acc["end"]), end)

    starts = sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])
    return aggregate(starts, build_state(lit(0), lit(0)), update_state)["words"]
