"""String helpers for parsing delimited names, recoding labels and formatting numbers for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazeframe.functions.quoting import Scalar, literal


def extract_name_field(name: str, index: int, separator: str = "_") -> Column:
    """Return the field at 0-based ``index`` of a delimited name, or NULL if the index is out of range.

    ``separator`` is a regular expression.
    """
    return F.expr(f"get(split({name}, {literal(separator)}), {index})")


def strip_patterns(text: str, patterns: Sequence[str]) -> Column:
    """Remove all matches of each regular expression, applying the patterns in order."""
    for pattern in patterns:
        text = f"regexp_replace({text}, {literal(pattern)}, '')"
    return F.expr(text)


def recode(
    value: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None
) -> Column:
    """Look up the value in ``mapping``, returning ``default`` for NULL and unmapped values."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return F.expr(f"CASE {value} {cases} ELSE {literal(default)} END")


def level_position(value: str, levels: Sequence[Scalar]) -> Column:
    """Return the value's 1-based position in ``levels`` for use as a sort key, or NULL if it is not listed."""
    return recode(
        value, {level: position for position, level in enumerate(levels, start=1)}
    )


def compose_key(
    parts: Sequence[str], separator: str = "_", missing: str = "NA"
) -> Column:
    """Concatenate the parts into a composite key, substituting ``missing`` for NULL parts."""
    parts_sql = ", ".join(
        f"coalesce(string({part}), {literal(missing)})" for part in parts
    )
    return F.expr(f"concat_ws({literal(separator)}, {parts_sql})")


def _format_number(value: str, digits: int, trim: bool = False) -> str:
    formatted = f"format_string('%.{digits}f', bround(double({value}), {digits}))"
    if trim and digits:
        formatted = f"regexp_replace({formatted}, '[.]?0+$', '')"
    return formatted


def format_numbers(
    template: str, *values: str, digits: int, trim: bool = False
) -> Column:
    """Format numbers into the ``%s`` placeholders of a template; return NULL if any of them is NULL.

    Values are rounded half to even and never use scientific notation. ``trim`` removes trailing zeros
    and a trailing decimal point.
    """
    all_not_null = " AND ".join(f"({value}) IS NOT NULL" for value in values)
    format_args = ", ".join(_format_number(value, digits, trim) for value in values)
    return F.expr(
        f"IF({all_not_null}, format_string({literal(template)}, {format_args}), NULL)"
    )


def format_p_value(p: str, equals: str = "") -> Column:
    """Format a p-value in journal style: '.031' after the ``equals`` prefix, or '< .001'."""
    formatted = (
        f"concat({literal(equals)}, regexp_replace({_format_number(p, 3)}, '^0', ''))"
    )
    return F.expr(
        f"CASE WHEN bround({p}, 3) = 0 THEN '< .001' WHEN {p} IS NOT NULL THEN {formatted} END"
    )
