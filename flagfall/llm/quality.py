"""Quality filters that reject documents that are short, repetitive or atypical of their language.

A language profile holds two histograms: character classes and most common words. The first detects
all-caps text, symbol noise and tables; the second detects word lists, keyword spam and text in
another language. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.joins import broadcast_if_small, join_null_safe
from flagfall.llm.frames import (
    bind_once,
    wrap_rows,
    wrap_with_doc_key,
    coalesce_to_empty,
    staged,
    unwrap_rows,
)
from flagfall.tuning import with_pushdown_barrier

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
# Character classes besides a-z, whitespace and the catch-all: uppercase letters, other
# letters, numbers, prose punctuation, exclamation and question marks, and symbols.
_RARE_CLASSES = (
    r"\p{Lu}",
    r"\p{Ll}\p{Lo}\p{M}",
    r"\p{N}",
    r".,;:'\"()\-",
    "!?",
    _SYMBOLS,
)
# Texts that make up more than this fraction of the rows are deduplicated before profiling.
# There can be at most 1 / fraction such texts, which bounds the broadcast size.
_FREQUENT_DUPLICATE_FRACTION = 1e-5
_RESULT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept "
    "char_distance word_distance"
).split()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances are Jensen-Shannon distances, 0 to 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.33
    max_word_distance: float = 0.25
    # A histogram of fewer characters or words is too noisy to be compared.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    min_profile_words: int = 2000


def build_language_profiles(docs: DataFrame, n_common_words: int = 24) -> DataFrame:
    """Build one profile per `lang`, including null, from all of `docs`.

    The columns are `lang`, `profile_words` (total word count), `class_counts`, `common_words`
    (most frequent first, ties broken lexicographically) and `word_counts`, whose last entry
    counts all other words. The end of a text counts as whitespace, and heavily duplicated texts
    are counted once.
    """
    tokens = _deduplicate_frequent_texts(docs).select(
        "lang", F.explode(_split_on_whitespace("text")).alias("word")
    )
    token_counts = with_pushdown_barrier(tokens.groupBy("lang", "word").count())
    count = F.col("count")
    n_classes = len(_RARE_CLASSES) + 3
    totals = (
        token_counts.withColumn(
            "classes", _char_class_counts(F.concat("word", F.lit(" ")), F.lit(1))
        )
        .groupBy("lang")
        .agg(
            F.sum(F.when(F.col("word") != "", count).otherwise(0)).alias(
                "profile_words"
            ),
            F.array(
                *(F.sum(count * F.col("classes")[i]) for i in range(n_classes))
            ).alias("class_counts"),
        )
    )
    word_counts = (
        token_counts.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
        .groupBy("lang", F.lower("word").alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    common_counts = F.coalesce("common.count", F.array())
    profiles = join_null_safe(totals, top_words, ["lang"], "left").select(
        *totals.columns,
        F.coalesce("common.word", F.array()).alias("common_words"),
        _append_remainder(common_counts, F.col("profile_words")).alias("word_counts"),
    )
    return staged(profiles, "language-profiles")


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
    n-grams that occur more than once in the text). `base_failed` flags too few words or too many
    repeated ones. Any other document is kept unless its `char_distance` or `word_distance` from
    the profile for its `lang` exceeds the threshold after correcting for sampling bias.

    `profiles` are built from `docs` if omitted. A distance is null, and its check is skipped, if
    the text is too short or its language has no profile with enough words. A null text has no
    words and fails. Rows are evaluated independently, regardless of id, and result columns
    overwrite existing columns of the same name.
    """
    evaluated = _apply_quality_rules(docs, profiles, rules)
    return unwrap_rows(evaluated, **{name: F.col(name) for name in _RESULT_COLUMNS})


def drop_low_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    evaluated = with_pushdown_barrier(
        _apply_quality_rules(docs, profiles, rules).select("row", "kept")
    )
    return unwrap_rows(evaluated.filter("kept"))


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance, 0 to 1, between two histograms with the same bins."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(
        F.greatest(
            F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) / 2, F.lit(0.0)
        )
    )


def _apply_quality_rules(
    docs: DataFrame, profiles: DataFrame | None, rules: QualityRules
) -> DataFrame:
    profiles = build_language_profiles(docs) if profiles is None else profiles
    usable_profiles = broadcast_if_small(
        profiles.filter(F.col("profile_words") >= rules.min_profile_words)
    )
    texts = wrap_rows(docs).select(
        "row", "row.lang", coalesce_to_empty("row.text").alias("text")
    )
    tokenized = with_pushdown_barrier(
        join_null_safe(texts, usable_profiles, ["lang"], "left")
        .withColumns(
            {
                "fields": _split_on_whitespace("text"),
                "n_chars": F.length("text").cast("long"),
            }
        )
        .withColumns(
            {
                "words": F.array_remove("fields", ""),
                "word_chars": F.col("n_chars") - F.size("fields") + 1,
                "classes": _char_class_counts(
                    F.concat("text", F.lit(" ")), F.size("fields")
                ),
            }
        )
        .drop("fields")
    )

    n_words = F.size("words").cast("long")
    n_chars = F.col("n_chars")
    has_profile = F.col("profile_words").isNotNull()
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
    )
    metrics = tokenized.withColumns(
        {
            "n_words": n_words,
            "n_symbols": F.col("classes")[_RARE_CLASSES.index(_SYMBOLS)],
            "n_dup_lines": bind_once(lines, _duplicate_count).cast("long"),
            "n_repeat_words": _repeated_word_count(F.col("words"), rules.repeat_window),
            "char_distance": F.when(
                has_profile & (n_chars >= rules.min_chars_to_compare),
                jensen_shannon_distance(F.col("classes"), F.col("class_counts")),
            ),
            "word_distance": F.when(
                has_profile & (n_words >= rules.min_words_to_compare),
                jensen_shannon_distance(_common_word_counts(), F.col("word_counts")),
            ),
        }
    ).drop("text", "words")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = _exceeds_distance_limit(
        "char_distance", rules.max_char_distance, "class_counts", n_chars
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, "word_counts", n_words
    )
    return with_pushdown_barrier(metrics).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def _exceeds_distance_limit(
    distance_col: str, limit: float, histogram_col: str, sample_size: Column
) -> Column:
    """Return whether a distance exceeds `limit` after correcting for finite-sample bias."""
    sampling_bias = F.try_divide(
        F.size(histogram_col) - 1, 8 * math.log(2) * sample_size
    )
    return F.coalesce(F.col(distance_col) ** 2 - sampling_bias > limit**2, F.lit(False))


def _deduplicate_frequent_texts(docs: DataFrame) -> DataFrame:
    texts = wrap_with_doc_key(docs).select(
        "key", "row.lang", coalesce_to_empty("row.text").alias("text")
    )
    texts = texts.withColumn("copy_of", F.xxhash64("key.text_hash", "lang"))
    frequent_hashes = (
        texts.groupBy("copy_of")
        .count()
        .filter(F.col("count") > max(1, docs.count() * _FREQUENT_DUPLICATE_FRACTION))
        .select("copy_of")
    )
    frequent_hashes = F.broadcast(staged(frequent_hashes, "flooding-texts"))
    infrequent_texts = texts.join(frequent_hashes, "copy_of", "left_anti").select(
        "lang", "text"
    )
    frequent_texts = texts.join(frequent_hashes, "copy_of", "left_semi").select(
        "lang", "text"
    )
    return infrequent_texts.union(frequent_texts.distinct())


def _split_on_whitespace(text_col: str) -> Column:
    """Split on each ASCII whitespace character, keeping empty strings."""
    return F.split(F.regexp_replace(text_col, r"[\x09-\x0D]", " "), " ")


def _char_class_counts(text: Column, n_whitespace: Column) -> Column:
    """Count the characters of each class in `text`, given its whitespace count."""

    def count_classes(rare_chars: Column, n_chars: Column) -> Column:
        counts = [
            F.regexp_count(rare_chars, F.lit(f"[{char_class}]"))
            for char_class in _RARE_CLASSES
        ]
        return _append_remainder(
            F.array(
                *counts, n_chars - n_whitespace - F.length(rare_chars), n_whitespace
            ),
            n_chars,
        )

    stripped_text = F.regexp_replace(text, f"[a-z{_WHITESPACE}]+", "")
    return bind_once(
        stripped_text,
        lambda rare_chars: bind_once(
            F.length(text).cast("long"), lambda n: count_classes(rare_chars, n)
        ),
    )


def _common_word_counts() -> Column:
    """Count each of the `common_words` in `words`, with a final bin for all other words."""

    def concat_short_words(max_bytes: Column) -> Column:
        short_words = F.filter("words", lambda word: F.octet_length(word) <= max_bytes)
        return F.lower(F.concat_ws("  ", F.lit(""), short_words, F.lit("")))

    def count_occurrences(text: Column, word: Column) -> Column:
        padded_word = F.concat(F.lit(" "), word, F.lit(" "))
        removed_bytes = F.octet_length(text) - F.octet_length(
            F.replace(text, padded_word)
        )
        return (removed_bytes / F.octet_length(padded_word)).cast("long")

    max_bytes = F.array_max(
        F.transform("common_words", lambda word: F.octet_length(word))
    )
    counts = bind_once(
        bind_once(max_bytes, concat_short_words),
        lambda text: F.transform(
            "common_words", lambda word: count_occurrences(text, word)
        ),
    )
    return _append_remainder(counts, F.size("words"))


def _window_hashes(hashes: Column, current_size: int, target_size: int) -> Column:
    """Combine hashes of `current_size`-word n-grams into hashes of `target_size`-word n-grams."""
    if current_size == target_size:
        return hashes
    step = min(current_size, target_size - current_size)

    def combine_hashes(current_hashes: Column) -> Column:
        slices = (
            F.slice(current_hashes, start, F.size(current_hashes) - step)
            for start in (1, step + 1)
        )
        return F.zip_with(*slices, lambda left, right: F.xxhash64(left, right))

    return _window_hashes(
        bind_once(hashes, combine_hashes), current_size + step, target_size
    )


def _repeated_word_count(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once, compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, i - 1)
            next_entry = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    def count_repeated_words(ngram_hashes: Column) -> Column:
        indexed_ngrams = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("window"), i.alias("start"))
        )
        n_repeated = bind_once(
            bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(_duplicate_count(ngram_hashes) > 0, n_repeated).otherwise(0)

    ngram_hashes = _window_hashes(
        F.transform(words, lambda word: F.xxhash64(word)), 1, ngram_size
    )
    return (
        F.when(
            F.size(words) > ngram_size, bind_once(ngram_hashes, count_repeated_words)
        )
        .otherwise(0)
        .cast("long")
    )


def _duplicate_count(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return bind_once(
        counts, lambda values: F.concat(values, F.array(total - _array_sum(values)))
    )


def _normalize_counts(counts: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return bind_once(
            _array_sum(values),
            lambda total: F.transform(values, lambda x: F.try_divide(x, total)),
        )

    return bind_once(counts, divide_by_sum)
