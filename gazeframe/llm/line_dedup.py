"""Remove boilerplate lines, identified by the number of distinct sites they appear on.

A HyperLogLog sketch per line hash estimates that count in one aggregation, regardless of the number of
sites. Only lines whose estimate is too close to the threshold are counted exactly. Only hashes are
shuffled until the final join, which attaches the positions of the lines to remove to each document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.columns import let, text_or_empty
from gazeframe.llm.remnants import find_near_duplicate_remnants
from gazeframe.operators.groups import measure
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import get_unique_column_name
from gazeframe.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates more than this many standard errors from the threshold skip the exact count.
_SKETCH_MARGIN_STD_ERRORS = 6
_WHITESPACE_CHARS = " \t\v\f\r"


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that sorts by id and tolerates NULL or duplicate ids."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def hash_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Return one row per non-blank line: ``document``, ``position``, and the hashed ``site`` and ``line``."""
    lines = docs.select(
        _document_key(id_column, text_column).alias("document"),
        F.when(F.col(site_column).isNotNull(), F.xxhash64(site_column)).alias("site"),
        F.split(text_or_empty(text_column), "\n").alias("lines"),
    ).select("document", "site", F.posexplode_outer("lines").alias("position", "line"))
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    return lines.filter(trimmed_line != "").withColumn(
        "line", F.unhex(F.md5(trimmed_line))
    )


def find_boilerplate(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the hashes in a materialized ``hash_lines`` table that occur on at least ``min_sites`` sites.

    Columns: ``line``, ``load`` (occurrence count), ``first_document``, ``n_sites`` and ``is_exact``.
    """
    margin = max(
        1.0, _SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    )
    line_stats = lines.groupBy("line").agg(
        F.count("*").alias("load"),
        F.min("document").alias("first_document"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
    )
    line_stats = materialize(line_stats.filter(F.col("n_sites") >= min_sites - margin))
    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = line_stats.filter(~is_above_margin).drop("n_sites")
    occurrences = skew_aware_join(
        lines,
        materialize_lookup(borderline.select("line", "load")),
        "line",
        F.struct("document", "position"),
        "inner",
    )
    exact_counts = occurrences.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = borderline.join(
        exact_counts.filter(F.col("n_sites") >= min_sites), "line"
    )
    estimated = line_stats.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    return estimated.unionByName(confirmed.withColumn("is_exact", F.lit(True)))


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    drop_remnants: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from every text, and add ``n_lines_removed``.

    With ``keep_first``, each line is retained in the document with the smallest id that contains it, so one
    copy of a widely syndicated article is preserved. ``drop_remnants`` requires ``keep_first``. It drops
    documents left blank, and the ``remnants`` of near-duplicates of a document that retains their lines.

    Lines are split on line feeds and trimmed before comparison. Blank lines are preserved, and a text with
    all its lines removed becomes empty. NULL and empty texts are returned unchanged; long texts are not
    truncated. A NULL site does not count as a site, but its documents are still cleaned. All remaining rows
    are returned, and duplicate rows get the same result; NULL ids sort last for ``keep_first``. Other columns
    pass through, but an existing ``n_lines_removed`` is overwritten. Empty input gives an empty result.
    """
    if drop_remnants and not keep_first:
        raise ValueError(
            "drop_remnants needs keep_first, or no document would keep the cut lines"
        )
    lines = materialize(hash_lines(docs, id_column, text_column, site_column))
    boilerplate = materialize_lookup(
        find_boilerplate(lines, min_sites, sketch_bits).drop("n_sites", "is_exact")
    )
    lines_to_remove = skew_aware_join(
        lines, boilerplate, "line", F.struct("document", "position"), "inner"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            F.col("document") != F.col("first_document")
        )
    key_column, positions_column, originals_column = (
        get_unique_column_name(docs, name) for name in ("document", "cut", "keepers")
    )
    aggregates = [F.collect_set("position").alias(positions_column)]
    if drop_remnants:
        # The likely original retains most of the removed lines, or else is the latest first_document,
        # since menu lines tend to first appear in early documents.
        candidate_originals = F.array(
            F.mode("first_document", deterministic=True), F.max("first_document")
        )
        aggregates.append(F.array_distinct(candidate_originals).alias(originals_column))
    removals = measure(
        lines_to_remove.groupBy(F.col("document").alias(key_column)).agg(*aggregates)
    )
    keyed_docs = docs.withColumn(key_column, _document_key(id_column, text_column))
    text = text_or_empty(text_column)
    joined = keyed_docs.join(removals.as_lookup(), key_column, "left")
    has_removals = F.col(positions_column).isNotNull()
    cleaned_text = F.when(
        has_removals, _remove_lines(text, F.col(positions_column))
    ).otherwise(F.col(text_column))
    if drop_remnants:
        joined = joined.filter(~has_removals | cleaned_text.rlike(r"\S"))
        modified_docs = (
            joined.filter(has_removals)
            .select(key_column, originals_column, text, cleaned_text)
            .toDF("document", "keepers", "text", "rest")
        )
        remnants = measure(
            find_near_duplicate_remnants(
                modified_docs, keyed_docs.select(key_column, text)
            ).toDF(key_column)
        )
        joined = joined.join(remnants.as_lookup(), key_column, "left_anti").drop(
            originals_column
        )
    n_removed = F.when(has_removals, F.size(positions_column)).otherwise(0).cast("long")
    return joined.withColumns(
        {text_column: cleaned_text, "n_lines_removed": n_removed}
    ).drop(key_column, positions_column)
