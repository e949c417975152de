"""Schemas, readers and schema validation for a study's raw tables."""

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Hand-coded video has 30 frames per second, from 3100 ms before noun onset to 4767 ms after it.
FRAME_TIMES = tuple(round(frame * 1000 / 30) for frame in range(-93, 144))


def frame_column_name(time_ms: int) -> str:
    """Return the column name for the frame at ``time_ms``, e.g. ``f_33`` for 33 or ``f_m33`` for -33."""
    return f"f_{time_ms}".replace("-", "m")


def parse_frame_times(columns: Iterable[str]) -> dict[str, int]:
    """Map each frame column in ``columns`` to its time in ms."""
    return {
        name: int(name.removeprefix("f_").replace("m", "-"))
        for name in columns
        if re.fullmatch(r"f_m?\d+", name)
    }


SCHEMAS = {
    "tracker_samples": """
        sample_seq bigint, recording_name string, recording_start timestamp_ntz,
        recording_duration bigint, media_name string, recording_timestamp bigint,
        studio_event string, studio_event_data string, fixation_index int,
        gaze_event_type string, gaze_event_duration int, gaze_point_x_adc_spx double,
        gaze_point_y_adc_spx double, validity_left int, validity_right int, pupil_left double,
        pupil_right double, exported_at timestamp_ntz""",
    "coded_trials": """
        line_no bigint, exported_at timestamp_ntz, sub_num string, age_months string, sex string,
        order_name string, tr_num string, prescreen_notes string, l_image string, c_image string,
        r_image string, target_side string, target_image string, condition_name string,
        response string, first_shift_gap string, rt string, crit_on_set string,
        crit_off_set string, """
    + ", ".join(f"{frame_column_name(time_ms)} string" for time_ms in FRAME_TIMES),
    "tracked_subjects": """
        study_id string, study_group string, test_date timestamp_ntz, study_order string,
        study_language string, keeper int, exclusion string, exclusion_details string,
        gender string, age_years double, child_dom_lang string, prof_eng double, prof_fr double,
        aoa_en int, aoa_fr int, vocab_eng int, vocab_fr int, vocab_total int, lang_mix int,
        edu_years int, ethnicity string""",
    "coded_subjects": """
        study_id string, test_date timestamp_ntz, gender string, order_code string,
        age_years double, age_exp_e int, age_exp_s int, vocab_eng string, vocab_sp string,
        lang_mix int, edu_years int, ethnicity string, notes string""",
    "comprehension_scores": "subj_id string, comp_e double, comp_s double",
    "keeper_decisions": """
        decision_id bigint, study_id string, keeper string, reason string,
        decided_at timestamp_ntz""",
    "pupil_exclusions": "study_id string, epoch string, window_number int",
    "aoi_boxes": """
        aoi_name string, x1 double, x2 double, x3 double, x4 double,
        y1 double, y2 double, y3 double, y4 double""",
    "picture_pairs": "target string, distractor string",
    "trial_orders": """
        study_order string, target string, target_side string, trial_type string,
        trial_number int""",
    "article_onsets": """
        target string, study_language string, trial_type string, site string,
        article_onset bigint""",
    "media_fixes": "media_name string, study_order string, fixed_name string",
}

# For each declared type, the stored types that the Parquet reader converts to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": ("int",),
    "double": ("float", "int"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a raw table is missing, lacks a declared column or has an incompatible column type."""


def table_path(data_dir: str, name: str) -> str:
    """Return a raw table's path: a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def find_schema_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return all mismatches between a table and its declared schema. Extra columns are ignored."""
    try:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    except AnalysisException as error:
        return [f"{name} cannot be read ({error.getCondition()})"]
    return [
        f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column)
        not in (expected_type, *_COMPATIBLE_TYPES.get(expected_type, ()))
    ]
