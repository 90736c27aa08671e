"""Line-level cleaning: remove lines that fail a rule, then reject texts with too much removed.

Implemented as a single projection of built-in functions, so no text is shuffled or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let

# Spark regexes treat only the six ASCII whitespace characters as whitespace.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"

# Sentence-ending punctuation, and runs of symbols that don't occur in normal prose.
SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
NOISE = r"[!?#*$%&|<>~^=_]{2,}"

# Menu entry separators, and navigation labels that match only as a whole line.
MENU_SEPARATOR = r"[|>›•·]"
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:next|previous)(?: page| post)?",
    "(?:read|learn|show) more",
    "back to top",
    "skip to (?:main )?content",
    "(?:about|contact) us",
)

# Phrases typical of web page boilerplate, such as footers and cookie notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "(?:privacy|cookie) policy",
    "terms of (?:use|service)",
    "uses? (?:of )?cookies",
    "(?:enable|requires) javascript",
    "subscribe to our newsletter",
    "follow us on",
    "share this (?:article|page|post)",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the cleaning rules. Percentages use integer arithmetic to avoid rounding."""

    # A line fails the punctuation rule if it has no sentence ending or exceeds this much noise.
    max_noise_percent: int = 10
    # A line is navigation if it has two or more separators and entries average at most this length.
    max_menu_entry_chars: int = 30
    # A line is boilerplate if it is a duplicate, or has a known phrase and is at most this long.
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A text is rejected if cleaning removes more than this percentage of its characters.
    max_lost_percent: int = 50
    # A text is also rejected if it is too short or too many of its words are in repeated n-grams.
    min_words: int = 20
    repeat_window_words: int = 8
    max_repeat_percent: int = 30


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each row.

    Metrics on the full input text, with words split on ASCII whitespace: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one),
    ``n_repeat_words`` (words in a repeated n-gram) and ``base_failed``. Cleaning results:
    ``n_removed_lines``, ``lost_chars`` and the rejection ``reason``, which is null for a kept row.

    Input columns with the same names are replaced. Each row is evaluated independently and in full,
    regardless of its id. Null text is treated as empty: all metrics are 0 and it is rejected as too
    short.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    parsed = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(lines, _has_word).alias("lines"),
        _clean_lines(lines, rules).alias("clean_lines"),
    )
    metrics = let(parsed, lambda bound: _compute_text_metrics(bound, rules))
    verdict = let(metrics, lambda bound: _add_verdict(bound, F.length(text), rules))
    # A generator is evaluated once per row, even if later filters or projections use many fields.
    output_columns = F.inline(F.array(verdict))
    return docs.drop(*docs.select(output_columns).columns).select("*", output_columns)


def failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the first failed rule: ``navigation``, ``boilerplate``, ``punctuation`` or null."""
    length = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR)).cast("long"),
        lambda n_separators: (n_separators >= 2)
        & ((n_separators + 1) * rules.max_menu_entry_chars >= length),
    )
    is_menu_label = line.rlike(rf"(?i)^\W*(?:{'|'.join(MENU_LABELS)})\W*$")
    has_boilerplate = line.rlike(
        rf"(?i)\b(?:{'|'.join(rules.boilerplate_phrases) or '(?!)'})"
    )
    noise_chars = F.length(
        F.array_join(F.regexp_extract_all(line, F.lit(NOISE), 0), "")
    )
    is_noisy = _exceeds_percent(noise_chars, length, rules.max_noise_percent)
    return (
        F.when(
            is_menu | (length <= rules.max_menu_entry_chars) & is_menu_label,
            "navigation",
        )
        .when((length <= rules.max_notice_chars) & has_boilerplate, "boilerplate")
        .when(is_noisy | _has_word(line) & ~line.rlike(SENTENCE_END), "punctuation")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD)


def _exceeds_percent(count: Column, total: Column, percent: int) -> Column:
    return count.cast("long") * 100 > total.cast("long") * percent


def _clean_lines(lines: Column, rules: LineRules) -> Column:
    """Drop failing and duplicate lines. Blank lines are tagged by index to survive deduplication."""
    valid_lines = F.filter(lines, lambda line: failed_rule(line, rules).isNull())
    tagged_lines = F.transform(
        valid_lines,
        lambda line, i: F.when(_has_word(line), line).otherwise(
            F.concat_ws("\n", line, i)
        ),
    )
    return F.transform(
        F.array_distinct(tagged_lines), lambda line: F.substring_index(line, "\n", 1)
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with duplicate keys. Their natural sort order must be by ``key`` first."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), select_duplicates)


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Each n-gram is first hashed on a subset of its words. In most texts all hashes are distinct, so
    the count short-circuits to 0. Otherwise the hashes are sorted, with start positions packed into
    the low bits, and only n-grams that share a hash are materialised and compared exactly.
    """

    def hash_ngram(start: Column) -> Column:
        offsets = sorted({*range(0, width, 3), width - 1})
        return F.xxhash64(*[F.get(words, start + offset) for offset in offsets])

    def pack_entry(ngram_hash: Column, start: Column) -> Column:
        return F.shiftleft(ngram_hash, 32).bitwiseOR(start.cast("long"))

    def extract_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.concat_ws(" ", F.slice(words, start + 1, width))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(width))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
        )

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_duplicate_entries(
            F.transform(hashes, pack_entry), lambda entry: F.shiftright(entry, 32)
        )
        duplicates = _filter_duplicate_entries(
            F.transform(candidates, extract_ngram), lambda entry: entry["window"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    ngram_hashes = F.transform(F.sequence(F.lit(0), F.size(words) - width), hash_ngram)
    return F.when(
        F.size(words) > width, let(ngram_hashes, count_repeated_words)
    ).otherwise(0)


def _compute_text_metrics(parsed: Column, rules: LineRules) -> Column:
    words = parsed["words"]
    lines = parsed["lines"]
    clean_lines = parsed["clean_lines"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(parsed["text"], F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            words,
            lambda bound: _count_repeated_ngram_words(bound, rules.repeat_window_words),
        ),
        "n_removed_lines": F.size(lines) - F.size(F.filter(clean_lines, _has_word)),
    }
    fields = [count.cast("long").alias(name) for name, count in counts.items()]
    return F.struct(*fields, F.array_join(clean_lines, "\n").alias("clean_text"))


def _add_verdict(metrics: Column, text_chars: Column, rules: LineRules) -> Column:
    is_too_short = metrics["n_words"] < rules.min_words
    is_repetitive = _exceeds_percent(
        metrics["n_repeat_words"], metrics["n_words"], rules.max_repeat_percent
    )
    lost_chars = (text_chars - F.length(metrics["clean_text"])).cast("long")
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            _exceeds_percent(lost_chars, text_chars, rules.max_lost_percent),
            "lost_too_much",
        )
    )
    return (
        metrics.withField("lost_chars", lost_chars)
        .withField("base_failed", is_too_short | is_repetitive)
        .withField("reason", reason)
        .withField("kept", reason.isNull())
    )
