"""Data quality checks to run before loading: unmatched join keys and a data dictionary of the tracker log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gazeframe.functions.numbers import finite_or_null
from gazeframe.functions.quoting import sql_literals
from gazeframe.functions.text import recode
from gazeframe.operators.copies import (
    POSITION_COLUMN,
    WORD_INDEX_SQL,
    count_distinct_sql,
)
from gazeframe.operators.summaries import melt
from gazeframe.operators.tables import append, derive, over, summarize

MAX_LEVELS = 10

# Columns are unpivoted together if they can be cast losslessly to the same type.
_TYPE_FAMILIES = {
    "string": "string",
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
}


def count_rows_by_key(df: DataFrame, key: str, weight: str = "1") -> DataFrame:
    """Return ``n_rows`` for each non-NULL ``key_value``, so that a hot key is a single row in later joins."""
    keyed = derive(df, key_value=key).filter("key_value IS NOT NULL")
    return summarize(keyed, ["key_value"], n_rows=f"sum({weight})")


def count_log_rows_by_key(log: DataFrame, key: str) -> DataFrame:
    """Apply ``count_rows_by_key`` to the tracker log, counting duplicate rows once."""
    bitmap_counts = summarize(
        derive(log, word=WORD_INDEX_SQL), [key, "word"], n=count_distinct_sql()
    )
    return count_rows_by_key(bitmap_counts, key, weight="n")


def find_unmatched_keys(
    counts: DataFrame, other: DataFrame, other_key: str, on: str = "key_value"
) -> DataFrame:
    """Return the key counts whose ``on`` column has no match in ``other``."""
    unmatched = counts.join(other.selectExpr(f"{other_key} AS {on}"), on, "left_anti")
    return unmatched.select("key_value", "n_rows")


def _get_distinct_values(
    log: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    # Identify columns by index until after deduplication, because an integer hashes faster than a name.
    stack_args = ", ".join(
        f"{index}, CAST({name} AS {data_type})" for index, name in enumerate(columns)
    )
    values = log.selectExpr(f"stack({len(columns)}, {stack_args}) AS (number, value)")
    distinct_values = values.filter("value IS NOT NULL").distinct()
    return derive(
        distinct_values, column_name=recode("number", dict(enumerate(columns)))
    )


def _profile_numeric_columns(values: DataFrame) -> DataFrame:
    return summarize(
        values,
        ["column_name"],
        n_distinct="count(*)",
        min_value="double(min(value))",
        max_value="double(max(value))",
    )


def _profile_string_columns(values: DataFrame) -> DataFrame:
    counts = summarize(values, ["column_name"], n_distinct="count(*)")
    # Spark applies the rank limit within each partition first, so a free-text column is never shuffled whole to one task.
    ranked = derive(values, rank=f"row_number() {over(['column_name'], ['value'])}")
    levels = summarize(
        ranked.filter(f"rank <= {MAX_LEVELS + 1}"),
        ["column_name"],
        level_values=f"""IF(count(*) <= {MAX_LEVELS},
                            array_join(sort_array(collect_list(value)), ', '), NULL)""",
    )
    return counts.join(levels, "column_name")


def build_data_dictionary(log: DataFrame) -> DataFrame:
    """Profile each string or numeric column: type, missing count, exact distinct count, range and levels.

    Duplicate rows count once, and non-finite numbers count as missing. Levels are listed for string columns
    with at most ``MAX_LEVELS`` distinct values. Duplicates affect only the missing count, which is computed
    from bitmaps, so the log never needs to be deduplicated.
    """
    column_types = {
        name: _TYPE_FAMILIES[dtype]
        for name, dtype in log.dtypes
        if dtype in _TYPE_FAMILIES
    }
    log = derive(
        log,
        **{
            name: finite_or_null(name)
            for name, dtype in column_types.items()
            if dtype == "double"
        },
    )

    bitmap_counts = summarize(
        derive(log, _word=WORD_INDEX_SQL),
        ["_word"],
        _n=count_distinct_sql(),
        _first=f"min({POSITION_COLUMN})",
        _last=f"max({POSITION_COLUMN})",
        **{name: count_distinct_sql(f"{name} IS NULL") for name in column_types},
    )
    totals = summarize(
        bitmap_counts,
        [],
        _n="sum(_n)",
        _first="min(_first)",
        _last="max(_last)",
        **{name: f"coalesce(sum({name}), 0)" for name in column_types},
    )
    missing_counts = melt(
        totals, ["_n", "_first", "_last"], list(column_types), "column_name", "bigint"
    )

    profiles = []
    for family in dict.fromkeys(_TYPE_FAMILIES.values()):
        if columns := [
            name
            for name, dtype in column_types.items()
            if dtype == family and name != POSITION_COLUMN
        ]:
            profile_fn = (
                _profile_string_columns
                if family == "string"
                else _profile_numeric_columns
            )
            profiles.append(profile_fn(_get_distinct_values(log, columns, family)))

    string_columns_sql = sql_literals(
        name for name, dtype in column_types.items() if dtype == "string"
    )
    is_position = f"column_name = '{POSITION_COLUMN}'"
    return missing_counts.join(append(profiles), "column_name", "left").selectExpr(
        "column_name",
        f"IF(column_name IN ({string_columns_sql}), 'character', 'numeric') AS column_type",
        "value AS n_missing",
        f"coalesce(IF({is_position}, _n, n_distinct), 0) AS n_distinct",
        f"IF({is_position}, _first, min_value) AS min_value",
        f"IF({is_position}, _last, max_value) AS max_value",
        "level_values",
    )
