"""Read and write the labs' CSV files: participant lists, design sheets and the coding tool's export."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gazeframe.sources import csv_files
from gazeframe.sources.raw import SCHEMAS, frame_column_name, parse_frame_times

# Maps column names to the lab's CSV headers. Frame columns use their signed time in ms as the header.
LAB_HEADERS = {
    "line_no": "Line No",
    "exported_at": "Exported At",
    "sub_num": "Sub Num",
    "age_months": "Months",
    "sex": "Sex",
    "order_name": "Order",
    "tr_num": "Tr Num",
    "prescreen_notes": "Prescreen Notes",
    "l_image": "L-image",
    "c_image": "C-Image",
    "r_image": "R-image",
    "target_side": "Target Side",
    "target_image": "Target Image",
    "condition_name": "Condition",
    "response": "Response",
    "first_shift_gap": "First Shift Gap",
    "rt": "RT",
    "crit_on_set": "CritOnSet",
    "crit_off_set": "CritOffSet",
}

# Coders enter '.' for a gaze shift and '-' for a look away.
MISSING_TOKENS = ("", ".", "-")

_COLUMN_RENAMES = {
    "months": "age_months",
    "order": "order_name",
    "condition": "condition_name",
}
_COLUMN_TYPES = {"line_no": "bigint", "exported_at": "timestamp_ntz"}

# String columns that are always populated, so an ID such as 'NA' must not be parsed as NULL.
_NON_NULL_COLUMNS = {
    "tracked_subjects": ("study_id",),
    "coded_subjects": ("study_id",),
    "comprehension_scores": ("subj_id",),
    "keeper_decisions": ("study_id",),
    "pupil_exclusions": ("study_id", "epoch"),
    "aoi_boxes": ("aoi_name",),
    "picture_pairs": ("target", "distractor"),
    "trial_orders": ("study_order", "target", "target_side", "trial_type"),
    "article_onsets": ("target", "study_language", "trial_type", "site"),
    "media_fixes": ("media_name", "study_order", "fixed_name"),
}

# Raw tables that the labs maintain as CSV (everything except the tracker export).
SHEETS = ("coded_trials", *_NON_NULL_COLUMNS)

# Types of the participant master list columns used in analyses.
SUBJECT_TYPES = {
    "study_id": "string",
    "gender": "string",
    "order_code": "string",
    "age_years": "double",
    "vocab_eng": "double",
    "vocab_sp": "double",
    "lang_mix": "int",
    "edu_years": "int",
    "ethnicity": "string",
    "notes": "string",
}


def read_subject_list(
    spark: SparkSession, path: str, encoding: str = csv_files.UTF_8
) -> DataFrame:
    """Read the participant master list, inferring the types of undeclared columns.

    Vocabulary scores are entered manually. ``n_unparsed`` counts the non-numeric ones in each row.
    """
    return csv_files.read_csv(
        spark,
        path,
        SUBJECT_TYPES,
        verbatim=["study_id"],
        hand_typed=["vocab_eng", "vocab_sp"],
        encoding=encoding,
    )


def write_coded_export(df: DataFrame, path: str) -> None:
    """Write hand-coded rows to CSV using the lab's headers, with NULL as an empty cell."""
    headers = LAB_HEADERS | {
        name: str(time_ms) for name, time_ms in parse_frame_times(df.columns).items()
    }
    csv_files.write_csv(
        df.toDF(*(headers.get(name, name) for name in df.columns)), path, null=""
    )


def read_coded_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the lab's CSV export into the ``coded_trials`` table layout.

    All columns stay strings except the line number and export timestamp. Header rows repeated in
    the data are retained so that an audit can account for them.
    """
    raw_df = csv_files.read_csv_text(spark, path, na=MISSING_TOKENS)
    column_names = (
        frame_column_name(int(h)) if re.fullmatch(r"-?\d+", h) else h
        for h in raw_df.columns
    )
    df = csv_files.clean_names(raw_df.toDF(*column_names)).withColumnsRenamed(
        _COLUMN_RENAMES
    )
    return csv_files.coerce_types(
        df, {name: _COLUMN_TYPES[name] for name in df.columns if name in _COLUMN_TYPES}
    )


def sheet_path(sheets_dir: str, name: str) -> str:
    """Return a raw table's CSV path: a UTF-8 file with a header row, or a directory of such files."""
    return f"{sheets_dir}/{name}.csv"


def _read_sheet_text(spark: SparkSession, sheets_dir: str, name: str) -> DataFrame:
    path = sheet_path(sheets_dir, name)
    if name == "coded_trials":
        return read_coded_export(spark, path)
    df = csv_files.clean_names(csv_files.read_csv_text(spark, path, na=()))
    nullable_columns = [
        column for column in df.columns if column not in _NON_NULL_COLUMNS[name]
    ]
    return df.replace(dict.fromkeys(["", "NA"]), subset=nullable_columns)


def read_sheet(spark: SparkSession, sheets_dir: str, name: str) -> DataFrame:
    """Read one of the ``SHEETS`` with its declared schema, matching columns by normalized header.

    Except in the hand-coded export, empty and 'NA' values become NULL, as do values that fail to cast.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    df = _read_sheet_text(spark, sheets_dir, name).selectExpr(*types)
    return csv_files.coerce_types(
        df, {column: dtype for column, dtype in types.items() if dtype != "string"}
    )


def find_sheet_schema_errors(
    spark: SparkSession, sheets_dir: str, name: str
) -> list[str]:
    """Return error messages for an unreadable sheet or its missing columns. Only the header is read."""
    try:
        actual_columns = _read_sheet_text(spark, sheets_dir, name).columns
    except AnalysisException as error:
        return [
            f"{sheet_path(sheets_dir, name)} cannot be read ({error.getCondition()})"
        ]
    missing_columns = (
        column
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in actual_columns
    )
    return [
        f"{sheet_path(sheets_dir, name)} lacks the column {column}"
        for column in missing_columns
    ]
