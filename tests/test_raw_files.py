"""Jobs that start from workbooks and CSV files, on files written by the tests."""

import pytest
from pyspark.sql import functions as F

from gridrisk.functions import null_missing_tokens
from gridrisk.plans import prejoined, training
from gridrisk.sources.csv import csv_scan, csv_sink
from gridrisk.sources.tables import read_table
from gridrisk.sources.workbook import ROSTER_COLUMNS, TERRITORY_COLUMNS, workbook_scan
from tests.conftest import rows_of_spark
from tests.test_sources import _is, _xlsx


def _sheet(*rows):
    # A sheet of text cells; None leaves a cell out.
    return "".join(
        f'<row r="{n}">' + "".join(_is(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None) + "</row>"
        for n, row in enumerate(rows, 1)
    )


def _book(folder, name, sheet, *rows):
    folder.mkdir(exist_ok=True)
    _xlsx(str(folder / name), {"Notes": _sheet(["not data"]), sheet: _sheet(*rows)})


def test_columns_bind_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text('C,B,A\nx,"4\n5",NA\n')
    got = csv_scan(spark, str(tmp_path), {"A": "a", "B": "b"}, line_order="place").orderBy("place").drop("place")
    assert rows_of_spark(got) == [("1", "2"), (None, "4\n5")]
    with pytest.raises(ValueError, match="C"):
        csv_scan(spark, str(tmp_path), ["C"])
    _book(tmp_path / "books", "1.xlsx", "S", ["County", "State", "Utility Number"], ["Bexar", "TX", "7"])
    _book(tmp_path / "books", "2.xlsx", "S", ["Utility Number", "Extra", "State", "County"], ["8", "x", "NM"])
    got = workbook_scan(spark, str(tmp_path / "books"), "S", 0, TERRITORY_COLUMNS)
    assert sorted(rows_of_spark(got)) == [("7", "TX", "Bexar"), ("8", "NM", None)]


@pytest.mark.parametrize("sheet,header", [("Other", "County"), ("S", "Shire")])
def test_missing_sheet_or_column_fails(spark, tmp_path, sheet, header):
    _book(tmp_path / "books", "1.xlsx", sheet, ["Utility Number", "State", header])
    with pytest.raises(Exception, match="no sheet 'S'|no column County"):
        workbook_scan(spark, str(tmp_path / "books"), "S", 0, TERRITORY_COLUMNS).collect()


def test_training_table_from_files(spark, tmp_path):
    head = list(ROSTER_COLUMNS)
    _book(tmp_path / "roster", "1.xlsx", "States", ["Title"], head, ["2024", "7 ", "Lone", "TX", "Municipal"])
    _book(tmp_path / "roster", "2.xlsx", "States", ["Title"], head[::-1], ["Cooperative", "NM", "Mesa", "8", "2024"])
    _book(tmp_path / "land", "1.xlsx", "Counties_States", list(TERRITORY_COLUMNS), ["7", "TX", "Bexar"], ["7", "TX", "Travis"])
    cells = [None, "7", None, "TX", None, "10", "1.5", "5", *[None] * 6, "100", *[None] * 8, "."]
    _book(tmp_path / "reliability", "1.xlsx", "Reliability_States", ["a"], ["b"], ["c"], cells)
    storms = tmp_path / "storms"
    storms.mkdir()
    (storms / "1.csv").write_text("EVENT_ID,STATE,EVENT_TYPE,DAMAGE_PROPERTY,DAMAGE_CROPS\n1,TEXAS,Hail,1K,\n2,TEXAS,None,2K,3\n")
    (storms / "2.csv").write_text("STATE,EVENT_ID,MORE,DAMAGE_CROPS,DAMAGE_PROPERTY,EVENT_TYPE\nTEXAS,NA,x,1,0.5K,None\n")
    codes = spark.createDataFrame([("TEXAS", "TX"), ("NEW MEXICO", "NM")], "state_name string, state_code string")
    folders = [str(tmp_path / name) for name in ("roster", "land", "reliability", "storms")]
    table, profile = str(tmp_path / "out" / "table"), str(tmp_path / "out" / "profile")
    got = training.training_from_files(spark, *folders, codes, table, profile)
    assert sorted(rows_of_spark(got)) == [
        ("7", "Lone", "TX", "Municipal", 2.0, 10.0, 1.5, 5.0, 100.0, 2.0, "Hail", 3500.0, 4.0, 1),
        ("8", "Mesa", "NM", "Cooperative", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "Unknown", 0.0, 0.0, 0),
    ]
    assert sorted(r[:7] for r in rows_of_spark(csv_scan(spark, profile))) == [
        ("2024", "7", "Lone", "TX", "Municipal", "2", "Bexar; Travis"),
        ("2024", "8", "Mesa", "NM", "Cooperative", None, None),
    ]


def test_collapse_from_csv_equals_collapse_of_table(spark, tmp_path, small_dir):
    merged = read_table(spark, small_dir, "merged_outages")
    names = {v: k for k, v in prejoined.MERGED_SOURCE_COLUMNS.items()}
    middle = merged.agg(F.percentile_approx("row_seq", 0.5)).first()[0]
    for part, rows, columns in (
        ("1", merged.where(F.col("row_seq") <= middle), list(names)),
        ("2", merged.where(F.col("row_seq") > middle), list(names)[::-1]),
    ):
        csv_sink(rows.orderBy("row_seq").select(*[F.col(c).alias(names[c]) for c in columns]), str(tmp_path / "in" / part))
    got = prejoined.prejoined_from_csv(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out"))
    read = merged.select("row_seq", *[null_missing_tokens(c).alias(c) for c in names])
    want = prejoined.collapse_to_csv(read, str(tmp_path / "want"))
    assert rows_of_spark(got) == rows_of_spark(want)
