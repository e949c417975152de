"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.operators.tables import get_unique_column_name

_PREFIX_SUM_BLOCK_SIZE = 256


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing NULL with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A named column is not enough: the optimizer may inline it into an array lambda, where it is
    re-evaluated for every element, making long texts take quadratic time.
    """
    return F.transform(F.array(value), body)[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty int array, in blocks because each append copies the array."""

    def accumulate(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        return let(
            accumulate(
                F.lit(0), F.transform(blocks, lambda block: array_sum(block, "int"))
            ),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        accumulate(offsets[i], block), 2, _PREFIX_SUM_BLOCK_SIZE
                    ),
                )
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), accumulate_blocks)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same name.

    The struct is evaluated once per row, regardless of how many fields a later filter or projection uses.
    """
    temp_column = get_unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, F.explode(F.array(struct)))
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)
