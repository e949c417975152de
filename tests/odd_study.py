"""Build a synthetically corrupted copy of a study, with far more data quality issues than real exports."""

from pathlib import Path

import duckdb

from gazeframe.sources.raw import SCHEMAS, table_path


def _corrupt_column_expr(
    column: str, key: str, num_buckets: int, *replacements: str
) -> str:
    """Build a SQL expression that deterministically injects each replacement into about 1 in ``num_buckets`` rows."""
    cases = " ".join(
        f"WHEN {bucket} THEN {value}" for bucket, value in enumerate(replacements)
    )
    return f"CASE hash(concat({key}, '{column}')) % {num_buckets} {cases} ELSE {column} END AS {column}"


def _build_corruption_query(
    key: str, num_buckets: int, **replacements: tuple[str, ...]
) -> str:
    columns = (
        _corrupt_column_expr(column, key, num_buckets, *values)
        for column, values in replacements.items()
    )
    return f"SELECT * REPLACE ({', '.join(columns)}) FROM clean"


_INVALID_VALUES = ("NULL", "'nan'::DOUBLE", "'inf'::DOUBLE", "'-inf'::DOUBLE")

_CORRUPTED_SAMPLES_SQL = _build_corruption_query(
    "sample_seq",
    300,
    gaze_point_x_adc_spx=_INVALID_VALUES,
    gaze_point_y_adc_spx=(*_INVALID_VALUES, "0", "-0.0::DOUBLE"),
    pupil_left=_INVALID_VALUES,
    pupil_right=_INVALID_VALUES,
    validity_left=("NULL",),
    studio_event=("''",),
    media_name=("NULL", "replace(media_name, '.wmv', '')"),
)

_CORRUPTION_QUERIES = {
    # Split trials with rows from another video, start sequence numbers below zero, and add duplicate rows.
    "tracker_samples": f"""
        SELECT * EXCLUDE (copy) REPLACE (
            sample_seq - 70000 AS sample_seq,
            if(hash(sample_seq) % 4000 = 0, 'Otter_EngMixed_L.wmv', media_name) AS media_name)
        FROM (SELECT *, unnest(range(if(hash(sample_seq) % 700 = 1, 4, 1))) AS copy FROM ({_CORRUPTED_SAMPLES_SQL}))
        ORDER BY hash(sample_seq // 40, copy)""",
    "coded_trials": _build_corruption_query(
        "line_no",
        60,
        sub_num=("NULL",),
        order_name=("NULL", "'unnamed'"),
        condition_name=("NULL",),
        prescreen_notes=("'.'", "'equipment malfunction'"),
        f_400=("NULL", "''", "'NA'", "' 1'"),
    ),
    "tracked_subjects": _build_corruption_query(
        "study_id",
        16,
        age_years=_INVALID_VALUES,
        prof_fr=_INVALID_VALUES,
        child_dom_lang=("NULL", "'english'"),
        study_language=("NULL",),
        aoa_en=("NULL",),
        edu_years=("NULL",),
    ),
    "coded_subjects": _build_corruption_query(
        "study_id",
        16,
        age_years=_INVALID_VALUES,
        gender=("NULL",),
        vocab_eng=("'NaN'", "'1e999'", "' 4.5e1 '", "'12f'"),
    ),
    "comprehension_scores": f"{_build_corruption_query('subj_id', 12, comp_e=_INVALID_VALUES)} UNION ALL FROM clean",
    "keeper_decisions": _build_corruption_query(
        "decision_id", 20, keeper=("NULL",), reason=("NULL", "''")
    ),
    "aoi_boxes": f"{_build_corruption_query('aoi_name', 25, x2=_INVALID_VALUES[1:], y1=('-3.5',))} UNION ALL FROM clean",
    "pupil_exclusions": "FROM clean UNION ALL FROM clean",
}


def write_corrupted_study(clean_dir: str, output_dir: Path) -> str:
    """Write the corrupted tables to ``output_dir`` and return its path."""
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.read_parquet(table_path(clean_dir, name)).create_view("clean")
            db.sql(_CORRUPTION_QUERIES.get(name, "FROM clean")).write_parquet(
                table_path(str(output_dir), name)
            )
    return str(output_dir)
