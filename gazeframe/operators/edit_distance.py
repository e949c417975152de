"""Exact similarity join and clustering of short strings by edit distance.

An edit inserts, deletes or substitutes one character. Two strings are at most ``k`` edits apart if and only if
an intermediate string lies half-way between them. Each string is therefore expanded into all variants within half
the edits, and the variants are used as join keys, which yields no false positives. The number of strings per key
is bounded by that key's own number of variants, regardless of table size: about a hundred for a distance of two
on 16-character strings over a three-letter alphabet.

This suits small alphabets, where nearly all strings share their q-grams and q-gram filtering is ineffective.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazeframe.functions.quoting import literal
from gazeframe.operators.groups import (
    repartition_if_large,
    measure,
    repartition_and_join,
)
from gazeframe.operators.tables import append, derive, summarize
from gazeframe.sources.scratch import materialize


def _edit_variants_sql(text_sql: str, alphabet: str, n_edits: int) -> str:
    """Return SQL for the array of distinct strings within ``n_edits`` edits of ``text_sql``."""
    letters = [literal(letter) for letter in ("", *alphabet)]
    edits_at_position = ", ".join(
        f"overlay(known, {letter}, place, {n_replaced})"
        for letter in letters
        for n_replaced in (0, 1)
    )
    single_edits = f"flatten(transform(sequence(1, length(known) + 1), place -> array({edits_at_position})))"
    variants = f"array({text_sql})"
    for _ in range(n_edits):
        variants = (
            f"array_distinct(flatten(transform({variants}, known -> {single_edits})))"
        )
    return variants


def _estimate_max_variants(strings: DataFrame, alphabet: str, n_edits: int) -> int:
    """Estimate an upper bound on the total number of variants that ``_edit_variants_sql`` generates for a table."""
    variants_per_edit = f"{2 * len(alphabet)} * (length(text) + 1)"
    return int(
        strings.selectExpr(f"sum(pow({variants_per_edit}, {n_edits}))").first()[0] or 0
    )


def edit_distance_join(strings: DataFrame, alphabet: str, max_edits: int) -> DataFrame:
    """Self-join the unique column ``text`` within ``max_edits``, returning ``text``, ``other`` and ``edits``.

    Each pair appears in both directions, and every string matches itself, including the empty string. NULL
    matches nothing. A character outside the alphabet fails the job, as pairs could otherwise be missed.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    non_null = strings.filter("text IS NOT NULL")
    error_message = literal(f"a string has letters other than {alphabet}")
    # Validate only one side: if both failed at once, Spark would wrap the message in another error.
    validated_text = f"IF(translate(text, {literal(alphabet)}, '') = '', text, raise_error({error_message}))"
    left_variants = _edit_variants_sql(validated_text, alphabet, max_edits // 2)
    right_variants = _edit_variants_sql("text", alphabet, (max_edits + 1) // 2)
    # Force a sort-merge join: Spark would estimate both sides from their size before the explode and broadcast one.
    left = non_null.selectExpr("text", f"explode({left_variants}) AS midway").hint(
        "merge"
    )
    right = non_null.selectExpr("text AS other", f"explode({right_variants}) AS midway")
    n_variants = _estimate_max_variants(non_null, alphabet, (max_edits + 1) // 2)
    matches = repartition_and_join(left, right, ["midway"], "inner", n_variants).select(
        "text", "other"
    )
    pairs = repartition_if_large(matches, ["other"], n_variants).distinct()
    return pairs.withColumn("edits", F.levenshtein("text", "other"))


def _select_greedy_centres(edges: DataFrame) -> DataFrame:
    """Select cluster centres greedily in rank order, skipping the neighbours of those already selected.

    ``edges`` pairs each ``text`` with itself and every higher-ranked neighbour ``other``. Each iteration selects
    all strings with no undecided higher-ranked neighbour, so few are needed (Blelloch, Fineman and Shun 2012).
    """
    undecided = measure(edges)
    centre_dfs = [edges.select("other").limit(0)]
    while undecided.n_rows:
        new_centres = measure(
            summarize(undecided.df, ["text"], n="count(*)")
            .filter("n = 1")
            .selectExpr("text AS other")
        )
        decided = measure(
            undecided.df.join(new_centres.as_lookup(), "other")
            .select("text")
            .distinct()
        ).as_lookup()
        remaining = undecided.df.join(decided, "text", "left_anti")
        undecided = measure(remaining.join(decided.toDF("other"), "other", "left_anti"))
        centre_dfs.append(new_centres.df)
    return append(centre_dfs)


def cluster_by_edit_distance(
    counts: DataFrame, alphabet: str, max_edits: int
) -> DataFrame:
    """Cluster a materialized table of unique ``text`` values and counts ``n`` around its most frequent strings.

    In descending order of frequency, a string becomes a centre unless one already lies within ``max_edits``. Ties
    are broken by MD5 digest. Each string gets its nearest ``centre`` (the most frequent if tied), the ``edits``
    to it, and ``n_similar``, the sum of the counts within ``max_edits``. Unlike connected components, which would
    merge everything on dense data, this keeps every string within ``max_edits`` of its centre.
    """
    ranks = counts.selectExpr("text", "struct(n, md5(text) AS digest) AS rank").hint(
        "merge"
    )
    pairs = materialize(
        edit_distance_join(counts, alphabet, max_edits).join(
            ranks.toDF("other", "theirs"), "other"
        )
    )
    centres = _select_greedy_centres(
        pairs.join(ranks, "text").filter("theirs >= rank").select("text", "other")
    )
    assignments = summarize(
        pairs.join(derive(centres, is_centre="true").hint("merge"), "other", "left"),
        ["text"],
        n="sum(IF(edits = 0, theirs.n, 0))",
        n_similar="sum(theirs.n)",
        nearest="max(struct(-edits, theirs, other AS centre, edits)) FILTER (WHERE is_centre)",
    )
    return assignments.select(
        "text", "n", "n_similar", "nearest.centre", "nearest.edits"
    )
