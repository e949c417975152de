"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazeframe.design import OVERALL
from gazeframe.functions.quoting import Scalar, identifier, sql_identifiers, literal

Expression = Column | str


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def _to_aliased_column(name: str, expression: Expression) -> Column:
    if isinstance(expression, str):
        return F.expr(f"{expression} AS {identifier(name)}")
    return expression.alias(name)


def derive(df: DataFrame, /, **columns: Expression) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL expression on the input row."""
    return df.withColumns(
        {name: _to_column(expression) for name, expression in columns.items()}
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def summarize(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Compute the named aggregates per group, returning exactly one row if ``keys`` is empty."""
    return df.groupBy(*keys).agg(
        *(
            _to_aliased_column(name, expression)
            for name, expression in aggregates.items()
        )
    )


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER (...)`` clause of a SQL window function."""
    order_clause = f"ORDER BY {sql_identifiers(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {sql_identifiers(partition_by) or 'true'} {order_clause} {frame})"


def create_small_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Scalar]], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted parameters. Missing fields are NULL."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's label in a new first column, ``label_col``."""
    return append(
        df.selectExpr(f"{literal(label)} AS {label_col}", "*")
        for label, df in dfs_by_label.items()
    )


def add_overall_level(df: DataFrame, column: str) -> DataFrame:
    """Duplicate each row with the level 'all', so that one aggregation gives subtotals and totals."""
    return derive(df, **{column: f"explode(array({column}, {literal(OVERALL)}))"})


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def patch_values(
    df: DataFrame, patches: DataFrame, column: str, fixed: str
) -> DataFrame:
    """Overwrite ``column`` with the matching patch's ``fixed`` value, joining on all other patch columns."""
    joined_df = df.join(
        patches, [key for key in patches.columns if key != fixed], "left"
    )
    return derive(joined_df, **{column: f"coalesce({fixed}, {column})"}).drop(fixed)


def complete(
    df: DataFrame, levels: Mapping[str, Sequence[Scalar]], zeros: Sequence[str] = ()
) -> DataFrame:
    """Return one row per combination of ``levels``. Added rows contain NULL, or 0 in the ``zeros`` columns."""
    column_types = dict(df.dtypes)
    grid = create_small_table(
        df.sparkSession,
        (
            dict(zip(levels, values, strict=True))
            for values in product(*levels.values())
        ),
        ", ".join(f"{name} {column_types[name]}" for name in levels),
    )
    completed_df = grid.join(df, list(levels), "left")
    return completed_df.fillna(0, list(zeros)) if zeros else completed_df
