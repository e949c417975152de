"""Document quality rules based on repetition counts and divergence from per-language reference distributions.

Each document is profiled with two histograms: characters by class, and words over the most frequent words
of its language. Each is compared by Jensen-Shannon distance with a reference computed from the whole
corpus. All logic uses DataFrame expressions, and no text is shuffled as long as the word lists can be
broadcast.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazeframe.llm.columns import array_sum, let, text_or_empty, with_struct_fields
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.sources.scratch import materialize

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# The first histogram bin is whitespace. Every other character is assigned to the first class below that
# matches it, or to a final catch-all bin.
CHARACTER_CLASSES = {
    "lower": r"[\p{Ll}\p{Lo}\p{M}]",
    "symbol": r"[#*$%&|<>]",
    "punctuation": r"\p{P}",
    "upper": r"\p{L}",
    "digit": r"\p{N}",
}
_N_CLASSES = len(CHARACTER_CLASSES) + 2

# Whitespace and most of the "lower" class. Listed explicitly so that Java regex uses its fast bitmap lookup.
_COMMON_CHARS_PATTERN = f"[{string.whitespace}{string.ascii_lowercase}]+"
_NON_LETTERS_PATTERN = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``assess_quality``. Distances range from 0 (identical histograms) to 1 (disjoint).

    A language's common words are its most frequent lower-cased letter sequences. The maximum possible word
    distance depends on how much of the language they cover, so the ``relative`` thresholds are fractions
    of the distance of a text with no common words. The sampling noise allowance raises the word threshold to
    at most ``relative_word_ceiling``. If the expected noise alone exceeds ``max_relative_word_noise``, the word
    histogram cannot distinguish the text from gibberish and the word check is skipped.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    n_common_words: int = 64
    max_character_distance: float = 0.17
    max_relative_word_distance: float = 0.5
    relative_word_ceiling: float = 0.95
    max_relative_word_noise: float = 0.9
    min_histogram_characters: int = 100
    min_histogram_words: int = 50
    min_reference_documents: int = 10
    noise_allowance: float = 3.0


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def _split_letter_runs(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NON_LETTERS_PATTERN), "")


def _count_character_classes(text: Column, words: Column) -> Column:
    """Count characters per class by stripping one class at a time, so that each pass scans less text."""

    def count_remaining(
        remainder: Column, n_remaining: Column, patterns: Sequence[str]
    ) -> Column:
        if not patterns:
            return F.array(n_remaining)
        return let(
            F.regexp_replace(remainder, f"{patterns[0]}+", ""),
            lambda stripped: F.array_prepend(
                count_remaining(stripped, F.length(stripped), patterns[1:]),
                n_remaining - F.length(stripped),
            ),
        )

    def build_histogram(n_word_chars: Column) -> Column:
        counts = count_remaining(
            F.regexp_replace(text, _COMMON_CHARS_PATTERN, ""),
            n_word_chars,
            list(CHARACTER_CLASSES.values()),
        )
        return F.array_prepend(counts, F.length(text) - n_word_chars)

    return let(F.length(F.concat_ws("", words)), build_histogram)


def _count_common_words(words: Column, common_words: Column, n_common: int) -> Column:
    """Return the out-of-vocabulary count followed by the count of each word in the comma-separated ``common_words``."""

    def find_run_starts(sorted_ranks: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(sorted_ranks))
        return F.filter(
            positions,
            lambda i: ~F.get(sorted_ranks, i).eqNullSafe(F.get(sorted_ranks, i - 1)),
        )

    def compute_run_lengths(starts: Column) -> Column:
        return F.transform(
            F.slice(starts, 2, n_common), lambda stop, i: stop - starts[i] - 1
        )

    def build_histogram(ranks: Column) -> Column:
        def count_by_rank(matched_ranks: Column) -> Column:
            # Append every rank once so that each one has a run in the sorted array.
            sorted_ranks = F.sort_array(
                F.concat(matched_ranks, F.sequence(F.lit(1), F.lit(n_common)))
            )
            return F.array_prepend(
                let(let(sorted_ranks, find_run_starts), compute_run_lengths),
                F.size(ranks) - F.size(matched_ranks),
            )

        return let(F.array_remove(ranks, 0), count_by_rank)

    return let(
        F.transform(words, lambda word: F.find_in_set(word, common_words)),
        build_histogram,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _hash_windows(hashes: Column, width: int, current_width: int = 1) -> Column:
    """Combine hashes of ``current_width``-word windows into hashes of ``width``-word windows by repeated doubling."""
    step = min(current_width, width - current_width)
    if not step:
        return hashes

    def widen(window_hashes: Column) -> Column:
        n = F.size(window_hashes) - step
        heads = F.slice(window_hashes, 1, n)
        tails = F.slice(window_hashes, step + 1, n)
        return F.zip_with(
            heads,
            tails,
            lambda head, tail: F.shiftleft(head, current_width).bitwiseXOR(tail),
        )

    return _hash_windows(let(hashes, widen), width, current_width + step)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a window that occurs more than once. Windows are compared by hash."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width)),
            )
        )

    def count_repeats(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    window_hashes = _hash_windows(
        F.transform(words, lambda word: F.xxhash64(word)), width
    )
    return F.when(F.size(words) > width, let(window_hashes, count_repeats)).otherwise(0)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between equal-length histograms, or NULL if either is empty or NULL."""

    def normalise(values: Column) -> Column:
        return let(
            array_sum(values, "double"),
            lambda n: F.transform(values, lambda v: F.try_divide(v, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalise(counts),
        normalise(reference),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(F.abs(array_sum(terms, "double")))


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's most frequent words, comma-separated, and its document count."""
    words_df = texts_df.select(
        "lang", F.explode(F.split(F.lower("text"), _NON_LETTERS_PATTERN)).alias("word")
    )
    counts_df = words_df.filter(F.col("word") != "").groupBy("lang", "word").count()
    # Spark applies the rank limit before the shuffle, so each language's task receives few rows.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= rules.n_common_words
    )
    word_lists_df = top_words_df.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("word")), ",").alias("common")
    )
    return (
        texts_df.groupBy("lang")
        .agg(F.count("*").alias("load"))
        .join(word_lists_df, "lang", "left")
    )


def _build_text_profiles(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Reduce each text to its counts and histograms."""
    text = F.col("text")
    common_words = F.coalesce("common", F.lit(""))

    def build_profile(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_character_classes(text, words).alias("characters"),
            _count_common_words(
                _split_letter_runs(text), common_words, rules.n_common_words
            ).alias("words"),
        )

    texts_df = skew_aware_join(
        texts_df,
        materialize_lookup(_find_common_words(texts_df, rules)),
        "lang",
        F.col("id"),
    )
    profiles_df = with_struct_fields(
        texts_df, let(_split_words(text), build_profile)
    ).drop("text", "common")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return profiles_df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )


def _build_reference_histograms(
    profiles_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Build each language's reference histograms from the documents that pass the base rules.

    Character proportions use the median, which is robust to junk documents. They are first rounded to three
    decimals to bound the aggregation state. Word counts are summed, and ``gibberish_distance`` is the
    distance between those totals and a text with no common words.
    """
    passes_base_rules = ~F.col("base_failed")
    proportions = (
        F.round(F.try_divide(F.col("characters")[i], "n_characters"), 3)
        for i in range(_N_CLASSES)
    )
    counts = (F.col("words")[i] for i in range(rules.n_common_words + 1))
    reference_characters = F.array(
        *(F.median(F.when(passes_base_rules, proportion)) for proportion in proportions)
    )
    reference_words = F.array(
        *(F.sum(F.when(passes_base_rules, count)) for count in counts)
    )
    has_enough_docs = F.count_if(passes_base_rules) >= rules.min_reference_documents
    gibberish_histogram = F.array_prepend(
        F.array_repeat(F.lit(0), rules.n_common_words), 1
    )
    return (
        profiles_df.withColumn("n_characters", array_sum(F.col("characters")))
        .groupBy("lang")
        .agg(
            F.count("*").alias("load"),
            F.when(has_enough_docs, reference_characters).alias("usual_characters"),
            F.when(has_enough_docs & (F.col("lang") != ""), reference_words).alias(
                "usual_words"
            ),
        )
        .withColumn(
            "gibberish_distance",
            jensen_shannon_distance(gibberish_histogram, F.col("usual_words")),
        )
    )


def _is_character_outlier(rules: QualityRules) -> Column:
    """Check whether the character distance exceeds its threshold, allowing for sampling noise at this text length."""
    n = array_sum(F.col("characters"))
    sampling_noise = F.try_divide(F.lit(_N_CLASSES - 1), 8 * math.log(2) * n)
    exceeds_threshold = (
        F.col("character_distance") ** 2
        > rules.max_character_distance**2 + rules.noise_allowance * sampling_noise
    )
    return F.coalesce(
        (n >= rules.min_histogram_characters) & exceeds_threshold, F.lit(False)
    )


def _expected_sampling_divergence(reference: Column, n: Column) -> Column:
    """Approximate the mean squared distance between ``reference`` and a sample of ``n`` draws from it.

    A rarely drawn bin contributes its probability; the contribution saturates at ``1 / (4 * n)`` bits.
    """

    def sum_bin_terms(scale: Column) -> Column:
        return array_sum(
            F.transform(reference, lambda count: 1 - F.exp(-4 * scale * count)),
            "double",
        )

    return F.try_divide(
        let(F.try_divide(n, array_sum(reference)), sum_bin_terms), 4 * n
    )


def _is_word_outlier(rules: QualityRules) -> Column:
    """Check whether the word distance exceeds the threshold for the text's language and length."""
    n = array_sum(F.col("words"))
    max_divergence = F.col("gibberish_distance") ** 2

    def compute_relative_threshold(sampling_noise: Column) -> Column:
        adjusted = F.least(
            rules.max_relative_word_distance**2 + sampling_noise,
            F.lit(rules.relative_word_ceiling**2),
        )
        return F.when(sampling_noise <= rules.max_relative_word_noise**2, adjusted)

    threshold = max_divergence * let(
        F.try_divide(
            _expected_sampling_divergence(F.col("usual_words"), n), max_divergence
        ),
        compute_relative_threshold,
    )
    return F.coalesce(
        (n >= rules.min_histogram_words) & (F.col("word_distance") ** 2 > threshold),
        F.lit(False),
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Apply the quality rules to every row of ``docs``, returning only its id and the following columns.

    - ``n_words``, ``word_chars``: number of words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in a window of ``repeat_window`` words that occurs more than once.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``kept``: the base rules pass and neither histogram is an outlier.
    - ``character_distance``, ``word_distance``: NULL if there is no reference or the histogram is empty.

    A NULL text is treated as empty and fails. Texts are never truncated. A histogram check is skipped if the
    text is below its minimum length or the language has too few documents. Rows without a language form one
    group and skip the word histogram check. Word frequency ties are broken alphabetically.
    Duplicate rows and NULL ids are processed like any other row, and empty input gives an empty result.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(language_column).alias("lang"),
        text_or_empty(text_column).alias("text"),
    )
    profiles_df = materialize(_build_text_profiles(texts_df, rules))
    scored_df = skew_aware_join(
        profiles_df,
        materialize_lookup(_build_reference_histograms(profiles_df, rules)),
        "lang",
        F.col("id"),
    )
    scored_df = scored_df.withColumns(
        {
            "character_distance": jensen_shannon_distance(
                F.col("characters"), F.col("usual_characters")
            ),
            "word_distance": jensen_shannon_distance(
                F.col("words"), F.col("usual_words")
            ),
        }
    )
    class_counts = {
        name: F.col("characters")[i].cast("long")
        for i, name in enumerate(["space", *CHARACTER_CLASSES])
    }
    return scored_df.select(
        F.col("id").alias(id_column),
        "n_words",
        (array_sum(F.col("characters")) - class_counts["space"]).alias("word_chars"),
        class_counts["symbol"].alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (
            ~(
                F.col("base_failed")
                | _is_character_outlier(rules)
                | _is_word_outlier(rules)
            )
        ).alias("kept"),
        "character_distance",
        "word_distance",
    )
