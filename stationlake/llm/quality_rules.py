"""Rule-based quality filtering: remove failing lines, then flag documents that lost too much."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    ceil,
    col,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    struct,
    transform,
    when,
)

from stationlake.llm.columns import (
    WORD_PATTERN,
    let,
    split_lines,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from stationlake.llm.text_statistics import word_statistics

SYMBOL = "[#*$%&|<>]"

_SENTENCE_PUNCTUATION = "[.!?:;…。！？؟।]"
_PUNCTUATION_RUN = r"[!?#*$%&<>=~^_]{2,}"
_MENU_SEPARATOR = r"\s[|>»›·•]\s"

# Common website navigation and boilerplate phrases.
_MENU_LINE = (
    r"(?i)^\W*(?:home|menu|next|previous|back to top|skip to (?:main )?content|read more"
    r"|sign (?:in|up)|log (?:in|out)|contact us|about us)[^\w.]*$"
)
_BOILERPLATE_NOTICE = (
    r"(?i)©|all rights reserved|(?:privacy|cookie) policy|terms of (?:use|service)|uses? cookies"
    r"|enable javascript|lorem ipsum|subscribe to our|follow us on|(?:licensed|released) under "
)


def bad_punctuation(line: Column) -> Column:
    """Flag lines with missing or excessive punctuation.

    A line fails if its second half has no sentence punctuation, or if runs such as ``!!`` and
    ``###`` make up more than 10% of its characters.
    """
    length = F.length(line)
    is_unterminated = ~right(line, ceil(length / 2).cast("int")).rlike(
        _SENTENCE_PUNCTUATION
    )
    run_chars = F.length(
        array_join(regexp_extract_all(line, lit(_PUNCTUATION_RUN), 0), "")
    )
    return is_unterminated | (run_chars > length / 10)


def navigation(line: Column) -> Column:
    """Flag common navigation labels and lines with three or more short, delimited items."""
    n_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    return line.rlike(_MENU_LINE) | (n_items >= greatest(lit(3), F.length(line) / 40))


def boilerplate(line: Column) -> Column:
    """Flag lines of at most 200 characters that contain a legal or site notice."""
    return (F.length(line) <= 200) & line.rlike(_BOILERPLATE_NOTICE)


LINE_RULES = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": bad_punctuation,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_removed_ratio: float = 0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics.

    A non-blank line is removed by the first rule it fails. ``removed_lines`` counts removals per
    rule, and ``lost_share`` is the fraction of characters removed.

    The original text provides ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. ``base_failed`` is true
    if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent of them are
    in repeated trigrams. A document is kept unless ``base_failed`` is true or ``lost_share``
    exceeds ``max_removed_ratio``.

    Null text is treated as empty: all counts are zero and it is rejected as too short. Rows are
    evaluated independently, without a shuffle, so ids and duplicates do not affect the result.
    """
    stats_col = unique_column_name(docs, "words")
    text = null_to_empty("text")
    stats = col(stats_col)
    base_failed = (stats["n_words"] < min_words) | (
        100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
    )

    def evaluate_line(line: Column) -> Column:
        failed_rule = when(~line.rlike(WORD_PATTERN), lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return struct(line.alias("line"), failed_rule.alias("failed"))

    def evaluate_document(lines: Column) -> Column:
        def count_failures(name: str) -> Column:
            return array_size(
                F.filter(lines, lambda line: line["failed"] == name)
            ).alias(name)

        clean_text = array_join(
            F.filter(lines, lambda line: line["failed"].isNull())["line"], "\n"
        )
        removed_ratio = (F.length(text) - F.length(clean_text)) / greatest(
            F.length(text), lit(1)
        )
        return struct(
            stats["n_words"].alias("n_words"),
            stats["word_chars"].alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            repeated_lines(lines["line"]).alias("n_dup_lines"),
            stats["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_ratio <= max_removed_ratio)).alias("kept"),
            struct(*map(count_failures, rules)).alias("removed_lines"),
            removed_ratio.alias("lost_share"),
            clean_text.alias("clean_text"),
        )

    stats_df = docs.withColumn(stats_col, word_statistics("text"))
    return with_struct_fields(
        stats_df, let(transform(split_lines(text), evaluate_line), evaluate_document)
    ).drop(stats_col)


def repeated_lines(lines: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    n_duplicates = let(
        non_blank, lambda arr: array_size(arr) - array_size(array_distinct(arr))
    )
    return n_duplicates.cast("bigint")
