"""CSV and workbook sources on files written by the tests."""

import tracemalloc
import zipfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from gridrisk.sources.csv import csv_scan, csv_sink, read_back, training_scan
from gridrisk.sources.workbook import ROSTER_COLUMNS, sheet_rows, workbook_scan

ODD_TEXT = [
    (" a ", 'q"uo,te', "line1\nline2", ""),
    (None, "é ☂ ", "  ", "x"),
    ("NA", ".", "\r\n", None),
    ("", "n/a", "tab\there", "0"),
]


def test_sink_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_TEXT, "a string, b string, c string, d string")
    path = str(tmp_path / "new" / "deeper" / "out")
    csv_sink(df, path)
    csv_sink(df, path)
    back = read_back(spark, path)
    assert Counter(map(tuple, back.collect())) == Counter(ODD_TEXT)
    header = open(next((tmp_path / "new" / "deeper" / "out").glob("part-*.csv"))).readline()
    assert header.strip() == "a,b,c,d"


def test_scan_tokens_and_columns(spark, tmp_path):
    df = spark.createDataFrame(ODD_TEXT, "A string, B string, C string, D string")
    path = str(tmp_path / "scan")
    csv_sink(df, path)
    got = csv_scan(spark, path, {"A": "a", "B": "b", "C": "c"}).collect()
    assert Counter(map(tuple, got)) == Counter(
        [(" a ", 'q"uo,te', "line1\nline2"), (None, "é ☂ ", "  "), (None, ".", "\r\n"), (None, None, "tab\there")]
    )
    with pytest.raises(ValueError):
        csv_scan(spark, path, ["A", "NOPE"])


def test_training_scan(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", "x", 1.5, 1), ("8", None, float("nan"), 0), ("9", "", None, 1)],
        "utility_number string, state string, saidi_minutes double, outage_risk int",
    )
    path = str(tmp_path / "train")
    csv_sink(df, path)
    got = sorted(training_scan(spark, path).collect())
    assert [tuple(r) for r in got] == [("007", "x", 1.5, 1), ("8", None, None, 0), ("9", None, None, 1)]
    assert dict(training_scan(spark, path).dtypes)["utility_number"] == "string"
    with pytest.raises(AnalysisException):
        training_scan(spark, str(tmp_path / "absent"))
    assert training_scan(spark, str(tmp_path / "absent"), fallback=path).count() == 3


def _xlsx(path, sheets):
    # A minimal workbook: shared and inline strings, a numeric cell, an
    # omitted cell, and rows addressed by reference.
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i+1}" Type="worksheet" Target="worksheets/s{i+1}.xml"/>'
                for i in range(len(names))
            )
            + "</Relationships>",
        )
        z.writestr(
            "xl/sharedStrings.xml",
            '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>Texas Co, "East"</t></si></sst>',
        )
        for i, body in enumerate(sheets.values()):
            z.writestr(
                f"xl/worksheets/s{i+1}.xml",
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + body
                + "</sheetData></worksheet>",
            )


def _is(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def test_workbook_scan(spark, tmp_path):
    header = "".join(_is(f"{c}2", h) for c, h in zip("ABCDE", ROSTER_COLUMNS))
    book1 = (
        '<row r="1">' + _is("A1", "Title") + "</row>"
        f'<row r="2">{header}</row>'
        '<row r="3"><c r="A3"><v>2024</v></c><c r="B3"><v>1001.0</v></c><c r="C3" t="s"><v>0</v></c>'
        + _is("D3", " TX ")
        + "</row>"
        '<row r="5">' + _is("B5", "0042") + _is("E5", "Municipal") + "</row>"
    )
    decoy = '<row r="1">' + _is("A1", "ignore me") + "</row>"
    _xlsx(str(tmp_path / "b1.xlsx"), {"Notes": decoy, "States": book1})
    _xlsx(str(tmp_path / "b2.xlsx"), {"States": f'<row r="1"/><row r="2">{header}</row>'})
    got = workbook_scan(spark, str(tmp_path), "States", 1, ROSTER_COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("2024", "1001", 'Texas Co, "East"', " TX ", None), (None, "0042", None, None, "Municipal")], key=repr
    )


def test_rows_leave_memory_once_read(tmp_path):
    count = 100_000
    _xlsx(str(tmp_path / "long.xlsx"), {"S": "".join(f'<row r="{i}"><c r="C{i}"><v>{i}.0</v></c></row>' for i in range(1, count + 1))})
    content = (tmp_path / "long.xlsx").read_bytes()
    tracemalloc.start()
    try:
        assert all(row == (i, [None, None, str(i + 1)]) for i, row in enumerate(sheet_rows(content, "S")))
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()
    assert sum(1 for _ in sheet_rows(content, "S")) == count


def test_odd_cells_and_rows(tmp_path):
    runs = '<row><c t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is></c><c/><c t="b"><v>1</v></c></row>'
    sheets = {"Odd": f'{runs}<row r="4"/><row><c r="AB5" t="s"><v>0</v></c><c t="inlineStr"><is><t/></is></c></row>', "Empty": ""}
    _xlsx(str(tmp_path / "odd.xlsx"), sheets)
    content = (tmp_path / "odd.xlsx").read_bytes()
    assert list(sheet_rows(content, "Odd")) == [
        (0, ["two runs", None, "TRUE"]),
        (3, []),
        (4, [None] * 27 + ['Texas Co, "East"', ""]),
    ]
    assert list(sheet_rows(content, "Empty")) == []
