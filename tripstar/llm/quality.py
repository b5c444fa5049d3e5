"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much content.

All rules are row-level built-in expressions, so no shuffle or Python UDF is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.jobs import evaluate_once, let, unique_column_name, text_or_empty

WINDOW_WORDS = 8

# Notices that sites put on every page.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels, matched only when they make up the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# In Spark regexes, \s matches the space and U+0009 to U+000D, so a word is a run of \S.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}~^\\]|[!?](?=[!?])|(?<=[!?])[!?]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]|[:;]\s*+$"""
_MENU_SEPARATOR = r"\s[|>»›•·/]\s"
_CONSECUTIVE_DUPLICATE_WORD = r"(?<!\S)(\S++)\s++(?=\1(?!\S))"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Line-level rules are listed first, in evaluation order."""

    # navigation: a line with at least three delimited items, averaging at most this many words per item
    max_menu_item_words: int = 4
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    # boilerplate: a line of at most this many characters that contains one of the phrases
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # punctuation: a line with no sentence terminator, or whose ratio of symbols and repeated marks exceeds this
    max_noise_share: float = 0.15
    # stutter: a line whose ratio of consecutive duplicate words exceeds this
    max_echo_share: float = 0.5

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex that matches any of the phrases literally. With no phrases, it never matches."""
    return "(?iu:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line fails, or null if it passes all rules or is blank."""

    def apply_rules(n_words: Column) -> Column:
        is_short = F.length(line) <= rules.max_notice_chars
        is_menu = let(
            _count_matches(line, _MENU_SEPARATOR),
            lambda n_seps: (n_seps >= 2)
            & (n_words - n_seps <= rules.max_menu_item_words * (n_seps + 1)),
        )
        is_button = is_short & line.rlike(
            rf"^\P{{L}}*{_build_phrase_pattern(rules.navigation_phrases)}\P{{L}}*$"
        )
        is_noisy = _count_matches(line, _NOISE) > rules.max_noise_share * F.length(line)
        return (
            F.when(n_words == 0, F.lit(None).cast("string"))
            .when(is_menu | is_button, "navigation")
            .when(
                is_short
                & line.rlike(
                    rf"\b{_build_phrase_pattern(rules.boilerplate_phrases)}\b"
                ),
                "boilerplate",
            )
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
            .when(
                _count_matches(line, _CONSECUTIVE_DUPLICATE_WORD)
                > rules.max_echo_share * n_words,
                "stutter",
            )
        )

    return let(_count_matches(line, _WORD), apply_rules)


def _filter_repeated_keys(starts: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the elements of ``starts`` whose key occurs more than once."""

    def find_adjacent_duplicates(pairs: Column) -> Column:
        return F.filter(
            pairs,
            lambda pair, i: (pair.key == F.get(pairs, i - 1).key)
            | (pair.key == F.get(pairs, i + 1).key),
        ).start

    def find_duplicates(keys: Column) -> Column:
        pairs = F.zip_with(
            keys,
            starts,
            lambda value, start: F.struct(value.alias("key"), start.alias("start")),
        )
        all_unique = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(all_unique, F.array().cast("array<int>")).otherwise(
            let(F.sort_array(pairs), find_adjacent_duplicates)
        )

    return let(F.transform(starts, lambda start: key_fn(start)), find_duplicates)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact match."""

    def ngram_at(start: Column) -> list[Column]:
        # Inside a loop, ``slice`` would copy the whole word array on every iteration.
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(WINDOW_WORDS)
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, ngram_size),
            )
        )

    all_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = let(
        all_starts,
        lambda starts: _filter_repeated_keys(
            starts, lambda i: F.xxhash64(*ngram_at(i))
        ),
    )
    repeated = let(
        candidates,
        lambda starts: _filter_repeated_keys(
            starts, lambda i: F.concat_ws(" ", *ngram_at(i))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(F.sort_array(repeated), count_covered_words)
    ).otherwise(0)


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        non_blank_lines = F.filter(lines.line, lambda line: line.rlike(_WORD))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matches(text, _SYMBOL),
            "n_dup_lines": let(
                non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": count_repeated_words(words),
        }
        failed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
        removed_ratio = F.try_divide(
            F.length(F.concat_ws("", failed_lines.line)),
            F.length(text) - F.size(lines) + 1,
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.concat_ws(
                "\n", F.filter(lines, lambda line: line.rule.isNull()).line
            ).alias("clean_text"),
            failed_lines.rule.alias("failed_rules"),
            F.coalesce(removed_ratio, F.lit(0.0)).alias("lost_share"),
        )

    labeled_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        ),
    )
    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return evaluate_once(
        let(
            all_words,
            lambda words: let(labeled_lines, lambda lines: build_metrics(words, lines)),
        )
    )


def _evaluate_thresholds(metrics: Column, rules: QualityRules) -> dict[str, Column]:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["lost_share"] <= rules.max_lost_share),
    }


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, the text with failing lines removed, and pass/fail flags to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text.
    - ``clean_text`` is the remaining text, ``failed_rules`` lists the rule each removed line failed, and ``lost_share``
      is the fraction of characters removed, excluding newlines. Text with no failing lines is unchanged.
    - ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if it is neither and
      ``lost_share`` is at most ``max_lost_share``.

    Null or empty text gets zero metrics and an empty ``clean_text``, and is not kept. Rows are evaluated independently,
    so ids are ignored, duplicate rows are preserved and empty input returns no rows.
    """
    metrics_col = unique_column_name(documents, "measures")
    metrics_df = documents.withColumn(
        metrics_col, _compute_metrics(text_or_empty(text_col), rules)
    )
    fields = {
        field: F.col(metrics_col)[field]
        for field in metrics_df.schema[metrics_col].dataType.names
    }
    return metrics_df.withColumns(
        fields | _evaluate_thresholds(F.col(metrics_col), rules)
    ).drop(metrics_col)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the cleaned text in ``text_col`` and no added columns."""
    metrics_col = unique_column_name(documents, "measures")
    metrics_df = documents.withColumn(
        metrics_col, _compute_metrics(text_or_empty(text_col), rules)
    )
    passed_df = metrics_df.filter(
        _evaluate_thresholds(F.col(metrics_col), rules)["kept"]
    )
    return passed_df.withColumn(text_col, F.col(metrics_col)["clean_text"]).drop(
        metrics_col
    )
