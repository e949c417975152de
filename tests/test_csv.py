"""Tests for reading and writing CSV. The edge-case strings are synthetic."""

import csv

import pytest

from gazeframe.sources import csv_files, lab_files
from gazeframe.sources.raw import read_table
from tests.support import assert_same_table, make_df, collect_tuples

EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    'ends in a quote"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n",
    "  outer spaces ",
    " ",
    "\ttab",
    "#hash",
    "nul\x00char",
    "€5 l’été – “ñ”",
    "目 → 🙂",
    "e\N{COMBINING ACUTE ACCENT}",
    "\x81\x85\N{LINE SEPARATOR}",
    "mid\N{BYTE ORDER MARK}mark",
    "long, " * 5000,
]


def write_csv_file(tmp_path, text, encoding="utf-8"):
    path = tmp_path / "sheet.csv"
    path.write_bytes(text.encode(encoding))
    return str(path)


@pytest.mark.parametrize(
    ("encoding", "codec"),
    [("utf-8", "utf-8"), ("utf-8-bom", "utf-8-sig"), ("windows-1252", "cp1252")],
)
def test_round_trip_preserves_text(spark, tmp_path, encoding, codec):
    df = make_df(
        spark,
        "`€ first` string, last string",
        *((text, text) for text in EDGE_CASE_VALUES)
    )
    csv_files.write_csv(df.repartition(3), str(tmp_path / "out"), encoding=encoding)
    expected = sorted(
        (text.encode(codec, "replace").decode(codec),) * 2 for text in EDGE_CASE_VALUES
    )

    result_df = csv_files.read_csv_text(spark, str(tmp_path / "out"), encoding=encoding)
    assert (result_df.columns, collect_tuples(result_df)) == (df.columns, expected)
    assert collect_tuples(result_df, "last") == [row[1:] for row in expected]

    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        assert path.read_bytes().startswith("€ first".encode(codec))
        with path.open(encoding=codec, newline="") as file:
            stdlib_rows += map(tuple, list(csv.reader(file))[1:])
    assert sorted(stdlib_rows) == expected


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    path = write_csv_file(tmp_path, '"Subj ID",CompE\r\n7,"9,5"\r\n8,\r\n', "utf-8-sig")
    result_df = csv_files.clean_names(
        csv_files.read_csv_text(spark, path, encoding="utf-8-bom")
    )
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["subj_id", "comp_e"],
        [("7", "9,5"), ("8", None)],
    )


def test_verbatim_ids_are_not_parsed_as_null(spark, tmp_path):
    ids = ["", "007", "NA"]
    df = make_df(
        spark, "id string, note string", *zip(ids, ["NA", "", None], strict=True)
    )
    csv_files.write_csv(df, str(tmp_path / "out"))
    result_df = csv_files.read_csv(spark, str(tmp_path / "out"), verbatim=["id"])
    assert collect_tuples(result_df) == [(row_id, None) for row_id in ids]


def test_applies_types_by_column_name_and_infers_the_rest(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "age,words,id,visits\n3.5, 61,01,2\nNA,NC,02,NA\n4,,03,\n"
    )
    result_df = csv_files.read_csv(
        spark, path, {"id": "string", "words": "double"}, hand_typed=["words"]
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "double",
        "double",
        "string",
        "int",
        "int",
    ]
    assert collect_tuples(result_df, "id", "words", "visits", "n_unparsed") == [
        ("01", 61, 2, 0),
        ("02", None, None, 1),
        ("03", None, None, 0),
    ]
    assert {
        dtype for _, dtype in csv_files.read_csv(spark, path, default="string").dtypes
    } == {"string"}
    with pytest.raises(ValueError, match="height"):
        csv_files.read_csv(spark, path, {"height": "double"})


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


def test_column_names_are_normalized_and_made_unique(spark):
    headers = [
        "Sub Num",
        "CritOnSet",
        "L-image",
        "RT",
        "GazePointX (ADCSpx)",
        "sub_num",
        "%",
    ]
    expected = [
        "sub_num",
        "crit_on_set",
        "l_image",
        "rt",
        "gaze_point_x_adc_spx",
        "sub_num_2",
        "unnamed",
    ]
    df = spark.range(1).selectExpr(*["id"] * len(headers)).toDF(*headers)
    assert csv_files.clean_names(df).columns == expected


def test_coded_export_round_trip_converts_missing_tokens_to_null(
    spark, odd_study, odd_plain, tmp_path
):
    path = tmp_path / "export"
    lab_files.write_coded_export(
        read_table(spark, odd_study, "coded_trials"), str(path)
    )
    headers = next(path.glob("*.csv")).read_text().partition("\n")[0].split(",")
    assert {"Line No", "Sub Num", "CritOnSet", "-3100", "0", "4767"} <= set(headers)
    expected = odd_plain.query("""SELECT line_no, exported_at,
                  nullif(nullif(nullif(COLUMNS(* EXCLUDE (line_no, exported_at)), ''), '.'), '-')
           FROM coded_trials""")
    assert_same_table(lab_files.read_coded_export(spark, str(path)), expected)


def test_subject_list_round_trip_restores_types(spark, odd_study, odd_plain, tmp_path):
    csv_files.write_csv(
        read_table(spark, odd_study, "coded_subjects"), str(tmp_path / "list")
    )
    result_df = lab_files.read_subject_list(spark, str(tmp_path / "list"))
    expected = odd_plain.query(
        """SELECT study_id, age_years, edu_years, nullif(nullif(notes, ''), 'NA') AS notes
           FROM coded_subjects"""
    )
    assert_same_table(result_df.select(*expected.column_names), expected)
    assert dict(result_df.dtypes)["test_date"].startswith("timestamp")
