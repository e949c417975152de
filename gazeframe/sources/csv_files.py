"""CSV I/O for lab data, with support for multiline fields, multiple null tokens and legacy encodings."""

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from gazeframe.functions.numbers import try_parse_number
from gazeframe.functions.quoting import identifier, sql_literals

UTF_8 = "utf-8"
UTF_8_BOM = "utf-8-bom"
WINDOWS_1252 = "windows-1252"

# Spark's CSV source does not support windows-1252. It matches Latin-1 except for bytes 0x80 to 0x9F,
# so these files are read and written as Latin-1 and the differing characters are translated per column.
_CHARSETS = {UTF_8: "UTF-8", UTF_8_BOM: "UTF-8", WINDOWS_1252: "ISO-8859-1"}
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_CP1252_EXTRAS_AS_LATIN1 = _CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")
_NON_CP1252_PATTERN = rf"[^\x00-\x7F\xA0-\xFF{_CP1252_EXTRA_CHARS}]"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Per RFC 4180, quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _get_charset(encoding: str) -> str:
    if encoding not in _CHARSETS:
        raise ValueError(
            f"unknown encoding {encoding!r}; choose one of {sorted(_CHARSETS)}"
        )
    return _CHARSETS[encoding]


def _encode_cp1252(df: DataFrame) -> DataFrame:
    to_latin1 = str.maketrans(_CP1252_EXTRA_CHARS, _CP1252_EXTRAS_AS_LATIN1)
    encoded_columns = {
        name: F.translate(
            F.regexp_replace(identifier(name), _NON_CP1252_PATTERN, "?"),
            _CP1252_EXTRA_CHARS,
            _CP1252_EXTRAS_AS_LATIN1,
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    headers = (
        re.sub(_NON_CP1252_PATTERN, "?", name).translate(to_latin1)
        for name in df.columns
    )
    return df.withColumns(encoded_columns).toDF(*headers)


def _decode_cp1252(df: DataFrame) -> DataFrame:
    from_latin1 = str.maketrans(_CP1252_EXTRAS_AS_LATIN1, _CP1252_EXTRA_CHARS)
    return df.select(
        *(
            F.translate(
                identifier(name), _CP1252_EXTRAS_AS_LATIN1, _CP1252_EXTRA_CHARS
            ).alias(name.translate(from_latin1))
            for name in df.columns
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    null: str = "NA",
    encoding: str = UTF_8,
    mode: str = "errorifexists",
) -> None:
    """Write a directory of CSV files with headers, one per partition. ``mode`` is Spark's save mode.

    With ``utf-8-bom``, every file starts with a byte-order mark. With ``windows-1252``, each
    unsupported code point is replaced with one question mark.
    """
    charset = _get_charset(encoding)
    if encoding == WINDOWS_1252:
        df = _encode_cp1252(df)
    elif encoding == UTF_8_BOM:
        first_column, *other_columns = df.columns
        if re.search(r'[",\r\n]', first_column):
            raise ValueError(
                f"a byte-order mark cannot precede the quoted header {first_column!r}"
            )
        df = df.toDF(_BYTE_ORDER_MARK + first_column, *other_columns)
    writer = df.write.options(
        **_CSV_OPTIONS,
        encoding=charset,
        nullValue=null,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
    )
    writer.mode(mode).csv(path)


def _build_csv_reader(spark: SparkSession, encoding: str) -> DataFrameReader:
    # Disable enforceSchema so that mismatched headers across files raise an error.
    return spark.read.options(
        **_CSV_OPTIONS,
        encoding=_get_charset(encoding),
        multiLine=True,
        enforceSchema=False,
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    na: Sequence[str] = ("", "NA"),
    verbatim: Collection[str] = (),
    encoding: str = UTF_8,
) -> DataFrame:
    """Read CSV files with headers, loading every column as a string.

    Values matching an ``na`` token become NULL, except in the ``verbatim`` columns, where
    IDs such as 'NA' must be preserved.
    """
    raw_df = _build_csv_reader(spark, encoding).csv(path)
    if encoding == WINDOWS_1252:
        raw_df = _decode_cp1252(raw_df)

    def build_column_expr(header: str) -> str:
        name = header.removeprefix(_BYTE_ORDER_MARK)
        null_tokens = () if name in verbatim else na
        # The CSV parser has already converted empty fields to NULL.
        value_expr = (
            identifier(header)
            if "" in null_tokens
            else f"coalesce({identifier(header)}, '')"
        )
        if null_tokens:
            value_expr = (
                f"IF({value_expr} IN ({sql_literals(null_tokens)}), NULL, {value_expr})"
            )
        return f"{value_expr} AS {identifier(name)}"

    return raw_df.selectExpr(*map(build_column_expr, raw_df.columns))


def coerce_types(
    df: DataFrame, types: Mapping[str, str], hand_typed: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns by name. Invalid values, such as 'NC' for a score, become NULL.

    Manually entered (``hand_typed``) columns must contain plain, finite decimal numbers.
    ``n_unparsed`` counts the non-null values in those columns that fail to parse in each row.
    """
    column_exprs = {
        name: F.expr(f"try_cast({identifier(name)} AS {dtype})")
        for name, dtype in types.items()
    }
    if hand_typed:
        column_exprs |= {
            name: try_parse_number(identifier(name)) for name in hand_typed
        }
        parse_failures = (
            F.isnotnull(identifier(name)) & column_exprs[name].isNull()
            for name in hand_typed
        )
        column_exprs["n_unparsed"] = sum(flag.cast("int") for flag in parse_failures)
    return df.withColumns(column_exprs)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    default: str | None = None,
    na: Sequence[str] = ("", "NA"),
    verbatim: Collection[str] = (),
    hand_typed: Sequence[str] = (),
    encoding: str = UTF_8,
) -> DataFrame:
    """Read CSV files with headers, applying ``types`` by column name rather than by position.

    Undeclared columns use the ``default`` type, or are inferred if it is None. Schema inference
    takes an extra pass over the files and treats only empty fields and the last ``na`` token as NULL.
    """
    raw_df = read_csv_text(spark, path, na=na, verbatim=verbatim, encoding=encoding)
    declared_types = dict.fromkeys(verbatim, "string") | dict(types or {})
    if missing_columns := sorted(set(declared_types) - set(raw_df.columns)):
        raise ValueError(f"{path} lacks the declared columns {missing_columns}")
    fallback_types = dict.fromkeys(raw_df.columns, default)
    if default is None and len(declared_types) < len(fallback_types):
        inferred_df = _build_csv_reader(spark, encoding).csv(
            path, inferSchema=True, nullValue=["", *na][-1]
        )
        fallback_types = {
            name: dtype
            for name, (_, dtype) in zip(fallback_types, inferred_df.dtypes, strict=True)
        }
    return coerce_types(raw_df, fallback_types | declared_types, hand_typed)


def clean_name(header: str) -> str:
    """Convert a header to snake_case: 'Sub Num' and 'SubNum' both become 'sub_num'."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", header)
    return "_".join(re.findall(r"[^\W_]+", spaced)).lower() or "unnamed"


def clean_names(df: DataFrame) -> DataFrame:
    """Convert all column names to snake_case, suffixing duplicates with _2, _3 and so on."""
    name_counts: Counter[str] = Counter()
    names = []
    for name in map(clean_name, df.columns):
        name_counts[name] += 1
        while name_counts[name] > 1:
            name = f"{name}_{name_counts[name]}"
            name_counts[name] += 1
        names.append(name)
    return df.toDF(*names)
