"""Tests for CSV reads and writes and the transform job. The malformed files are synthetic."""

import datetime as dt
import itertools
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

import lakeload
from lakeload.functions.fields import is_complete
from lakeload.operators.cleaning import clean
from lakeload.plans.transform import uploads_to_parquet
from lakeload.sources.uploads import parse_rows_by_position
from lakeload.workspace import create_literal_df
from tests.awkward_data import HEADER
from tests.support import (
    DAY,
    to_multiset,
    get_physical_plan,
    collect_rows,
    sale,
    make_uploads_df,
    write_files,
)

DIRTY_CSV = f"""{HEADER}
1,K1,10.25,Lamp,2024-03-01
2,,20.00,Sofa,2024-03-01
3,K2,"",Rug,2024-03-01
4,K2,5.50, ,2024-03-02
5,NULL,1.00,Vase,2024-03-02
6,K3,abc,Mug,2024-03-02
7,K3,2.00,Pen
8,K4,3.00,Cup,2024-03-03,extra
9,K4,-4.00,"Desk, oak",2024-02-30
1,K1,10.25,Lamp,2024-03-01

,,,,
"""

values = st.none() | st.text('a0 ,"\\\n\r\t#\u00e9\U0001f388', max_size=6)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def load(spark, tmp_path, as_of=DAY, options=None, **files):
    source = write_files(tmp_path / "in", **files)
    return lakeload.csv_to_parquet(
        spark, source, str(tmp_path / "out"), as_of, **(options or {})
    )


def test_drops_only_rows_with_missing_values(spark, tmp_path):
    report = load(spark, tmp_path, dirty=DIRTY_CSV)
    output_df = report.output(spark)

    assert (report.rows_read, report.rows_kept, report.rows_dropped) == (11, 7, 4)
    assert sorted(row[0] for row in collect_rows(output_df)) == list("1145689")
    assert [dtype for _, dtype in output_df.dtypes] == [*["string"] * 5, "date"]
    assert {row[-1] for row in collect_rows(output_df)} == {DAY}
    assert collect_rows(lakeload.validation_summary(output_df, strict=False)) == [
        (7, 5, 26.0, 1)
    ]
    with pytest.raises(PySparkException, match="not numeric: 'abc'"):
        lakeload.validation_summary(output_df).collect()


def test_parsing_upload_body_matches_reading_csv_file(spark, tmp_path):
    text = (
        DIRTY_CSV
        + '10,K5,1.00,"Tray \\"Dusk\\", brass",2024-03-04\r\n  \n11,K5,1.00,12" rod,x'
    )
    file_df = lakeload.read_csv(spark, write_files(tmp_path, dirty=text))
    parsed_df = parse_rows_by_position(make_uploads_df(spark, [("a.csv", text)])).drop(
        "upload_id"
    )
    assert to_multiset(parsed_df) == to_multiset(file_df)


def test_processed_date_defaults_to_today(spark, tmp_path):
    (row,) = load(spark, tmp_path, as_of=None, a="x\n1\n").output(spark).collect()
    assert abs(row.processed_date - dt.date.today()) <= dt.timedelta(1)


def test_source_processed_date_is_null_checked_then_overwritten_in_place(
    spark, tmp_path
):
    output_df = load(
        spark, tmp_path, a="Processed_Date,b.c\nsoon,1\n,2\nsoon,\n"
    ).output(spark)
    assert output_df.dtypes == [("processed_date", "date"), ("b.c", "string")]
    assert collect_rows(output_df) == [(DAY, "1")]


def test_header_only_input_writes_empty_table_with_schema(spark, tmp_path):
    report = load(spark, tmp_path, a=HEADER + "\n")
    assert (report.rows_read, report.rows_kept) == (0, 0)
    output_df = spark.read.parquet(report.destination)
    assert collect_rows(lakeload.validation_summary(output_df)) == [(0, 0, None, 0)]


def test_load_fully_overwrites_previous_output(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "out" / "old"))
    report = load(spark, tmp_path, a="x\n1\n")
    assert collect_rows(
        spark.read.option("recursiveFileLookup", True).parquet(report.destination)
    ) == [("1", DAY)]


def test_subdirectories_are_not_read(spark, tmp_path):
    write_files(tmp_path / "in" / "archive", old="x\n2\n")
    assert load(spark, tmp_path, a="x\n1\n").rows_read == 1


def test_mismatched_headers_fail_unless_read_by_position(spark, tmp_path):
    files = {"a": "x,y\n1,2\n", "b": "y,x\n3,4\n"}
    with pytest.raises(Exception, match="CSV header does not conform"):
        load(spark, tmp_path, **files)
    assert (
        load(spark, tmp_path, options={"enforceSchema": "true"}, **files).rows_kept == 2
    )


def test_duplicate_and_empty_column_names_are_numbered_when_read_by_position(
    spark, tmp_path
):
    report = load(
        spark, tmp_path, options={"enforceSchema": "true"}, a="a,A,,b\n1,2,3,4\n"
    )
    assert report.schema.names == ["a0", "A1", "_c2", "b", "processed_date"]


def test_missing_or_empty_source_preserves_existing_output(spark, tmp_path):
    report = load(spark, tmp_path, a="x\n1\n")
    for source, error in [
        ("absent", "PATH_NOT_FOUND"),
        ("empty", "UNABLE_TO_INFER_SCHEMA"),
    ]:
        write_files(tmp_path / "empty")
        with pytest.raises(AnalysisException, match=error):
            lakeload.csv_to_parquet(spark, str(tmp_path / source), report.destination)
    assert report.output(spark).count() == 1


@pytest.mark.parametrize("destination", ["in", "in/out", "in/../in/", "."])
def test_rejects_destination_overlapping_source(spark, tmp_path, destination):
    source = write_files(tmp_path / "in", a="x\n1\n")
    with pytest.raises(ValueError, match="overlaps"):
        lakeload.csv_to_parquet(spark, source, f"{tmp_path}/{destination}")
    assert Path(source, "a.csv").exists()


@pytest.mark.parametrize("write", [lakeload.write_parquet, lakeload.land_csv])
def test_write_rejects_overwriting_its_input_directory(spark, tmp_path, write):
    folder = str(tmp_path / "a table")
    spark.range(3).write.parquet(folder)
    df = spark.read.parquet(folder)
    with pytest.raises(ValueError, match="overlaps"):
        write(df.filter("id > 0"), folder)
    (tmp_path / "a").mkdir()
    write(df, str(tmp_path / "a"))
    assert df.count() == 3


def test_clean_does_not_shuffle(spark, tmp_path):
    df = lakeload.read_csv(spark, write_files(tmp_path, dirty=DIRTY_CSV))
    assert "Exchange" not in get_physical_plan(clean(df, DAY))


def test_nan_counts_as_missing_in_typed_columns(spark):
    df = create_literal_df(
        spark, [(1.0, 1), (float("nan"), 2), (3.0, None)], "x double, y int"
    )
    assert collect_rows(lakeload.drop_null_rows(df)) == [(1.0, 1)]
    assert collect_rows(lakeload.cleaning_counts(df)) == [(3, 1)]


def test_drops_incomplete_rows_from_wide_table(spark):
    text_ddl = ", ".join(f"`text.{n}` string" for n in range(40))
    complete_row = (*"a" * 39, " ", 1.0, 1)
    missing_cases = [
        (0, None),
        (0, ""),
        (39, None),
        (39, ""),
        (40, None),
        (40, float("nan")),
        (41, None),
    ]
    rows = [
        (*complete_row[:index], value, *complete_row[index + 1 :])
        for index, value in missing_cases
    ]
    df = create_literal_df(
        spark,
        [complete_row, *rows, (None, "", *complete_row[2:])],
        f"{text_ddl}, x double, y int",
    )
    assert collect_rows(lakeload.drop_null_rows(df)) == [complete_row]
    assert df.filter(~is_complete(df)).count() == len(missing_cases) + 1


def test_wide_csv_is_cataloged_and_loaded(spark, tmp_path, database):
    column_names = [f"c{n}" for n in range(300)]
    lines = [
        column_names,
        ["1"] * 300,
        ["2"] * 299 + ["x"],
        [""] + ["3"] * 298 + ["3.5"],
    ]
    report = load(spark, tmp_path, wide="\n".join(map(",".join, lines)))
    assert (report.rows_read, report.rows_kept) == (3, 2)

    columns = collect_rows(
        lakeload.catalog_csv(spark, str(tmp_path / "in"), f"{database}.input")
    )
    assert columns[0] == (1, "c0", "bigint", 2)
    assert columns[1:-1] == [(n + 1, f"c{n}", "bigint", 3) for n in range(1, 299)]
    assert columns[-1] == (300, "c299", "string", 3)


@hypothesis_settings
@given(st.lists(st.tuples(values, values, values), min_size=60), st.integers(1, 4))
def test_arbitrary_text_round_trips_through_landing_and_loading(
    spark, tmp_path_factory, rows, num_files
):
    folder = tmp_path_factory.mktemp("trip")
    source = str(folder / "in")
    destination = str(folder / "out")
    rows = [*rows, ("a", "b", "c"), (None, None, None)]
    df = create_literal_df(spark, rows, "a string, b string, c string")
    lakeload.land_csv(df.repartition(num_files), source)

    landed_df = lakeload.read_csv(spark, source, **lakeload.LOSSLESS)
    assert to_multiset(landed_df) == to_multiset(
        [value or None for value in row] for row in rows
    )
    report = lakeload.csv_to_parquet(
        spark, source, destination, DAY, **lakeload.LOSSLESS
    )
    assert report.rows_read == len(rows)
    assert to_multiset(report.output(spark)) == to_multiset(
        (*row, DAY) for row in rows if all(row)
    )
    assert to_multiset(clean(report.output(spark), DAY)) == to_multiset(
        report.output(spark)
    )


def test_special_character_sequences_round_trip_through_landing(spark, tmp_path):
    sequences = [
        itertools.product('a ,"\\\n\r\0', repeat=length) for length in range(1, 6)
    ]
    texts = ["".join(chars) for chars in itertools.chain(*sequences)]
    rows = [row for text in texts for row in ((text, text, text), (text, None, "end"))]
    lakeload.land_csv(
        create_literal_df(spark, rows, "a string, b string, c string"), str(tmp_path)
    )
    assert to_multiset(
        lakeload.read_csv(spark, str(tmp_path), **lakeload.LOSSLESS)
    ) == to_multiset(rows)


def test_nulls_and_whitespace_round_trip_in_single_column_csv(spark, tmp_path):
    rows = [("a",), (None,), (" ",), (None,)]
    lakeload.land_csv(
        create_literal_df(spark, rows, "only string"), str(tmp_path / "csv")
    )
    assert to_multiset(
        lakeload.read_csv(spark, str(tmp_path / "csv"), **lakeload.LOSSLESS)
    ) == to_multiset(rows)


def test_landing_overwrites_directory_unless_replace_is_false(spark, tmp_path):
    path = str(tmp_path / "csv")
    lakeload.land_csv(spark.range(4).repartition(2), path)
    assert {file.read_text().split()[0] for file in Path(path).glob("*.csv")} == {"id"}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        lakeload.land_csv(spark.range(1), path, replace=False)
    lakeload.land_csv(spark.range(1), path)
    assert collect_rows(lakeload.read_csv(spark, path)) == [("0",)]


def test_loads_only_latest_uploads_directly_under_prefix(spark, tmp_path):
    def make_csv(*ids):
        return "\n".join([HEADER, *[",".join(sale(id)) for id in ids], "9,,,,"])

    keys = [
        "input/a.csv",
        "input/a.csv",
        "input/b.csv",
        "input/old/c.csv",
        "other/d.csv",
    ]
    uploads_df = make_uploads_df(
        spark, [(key, make_csv(n)) for n, key in enumerate(keys)]
    )
    report = uploads_to_parquet(uploads_df, "input/", str(tmp_path / "out"), DAY)
    assert (report.rows_read, report.rows_kept) == (4, 2)
    assert to_multiset(report.output(spark)) == to_multiset(
        [(*sale(1), DAY), (*sale(2), DAY)]
    )
