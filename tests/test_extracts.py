import csv
import io
from datetime import date

from demandcycles.plans.ingest import publish_curve_from_extract, load_extract
from demandcycles.sources.extracts import parse_lines, read_lines
from demandcycles.sources.folder_table import FolderTable
from tests.support import collect_sorted_rows, week

HEADER = "SHOP_ID,BEGIN_OF_WEEK,CATEGORY_LEVEL_1,CATEGORY_LEVEL_2,QTY,QTY_CAPPED,NUM_SOLD_ITEMS,NUM_INSTOCK_ITEMS"

# Synthetic test data; most lines are intentionally malformed.
EXPECTED_STATUS_BY_LINE = {
    "1,2019-03-04,a,b,1.5,-2,3,4": "ok",
    '"1","2019-03-04 00:00:00","",,,"",,-9223372036854775808': "ok",
    "007,2019-03-05, a , b ,0,0,0,0": "ok",
    "1,2019-03-04,a,b,1,2,3": "bad_fields",
    "1,2019-03-04,a,b,1,2,3,4,": "bad_fields",
    '1,2019-03-04,"a,b,1,2,3,4': "bad_fields",
    '1,2019-03-04,"a"x,b,1,2,3,4': "bad_fields",
    '1,2019-03-04,8" pots,b,1,2,3,4': "bad_fields",
    " ": "bad_fields",
    ",,,,,,,": "bad_week",
    "x,2019-02-30,a,b,1,2,3,4": "bad_week",
    "1,04.03.2019,a,b,1,2,3,4": "bad_week",
    ",2019-03-04,a,b,1,2,3,4": "bad_number",
    "1,2019-03-04,a,b,n/a,2,3,4": "bad_number",
    '1,2019-03-04,a,b,1,"2,5",3,4': "bad_number",
    "1,2019-03-04,a,b,1e3,2,3,4": "bad_number",
    "1,2019-03-04,a,b,1.,2,3,4": "bad_number",
    "1,2019-03-04,a,b,1,2, 3,4": "bad_number",
    "1,2019-03-04,a,b,1,2,+3,4": "bad_number",
    "1,2019-03-04,a,b,1,2,٣,4": "bad_number",
    "1,2019-03-04,a,b,1,2,3,4.0": "bad_number",
    "1,2019-03-04,a,b,1,2,3,9223372036854775808": "bad_number",
}


def test_parse_lines_assigns_first_matching_status(spark):
    lines = [HEADER, "", *EXPECTED_STATUS_BY_LINE]
    parsed = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "raw_line string")
    ).collect()
    assert [row.status for row in parsed] == list(EXPECTED_STATUS_BY_LINE.values())
    assert tuple(parsed[1]) == (
        "ok",
        1,
        date(2019, 3, 4),
        None,
        None,
        None,
        None,
        None,
        -(2**63),
        None,
    )
    assert tuple(parsed[2])[1:5] == (7, date(2019, 3, 5), " a ", " b ")
    assert [tuple(row)[1:] for row in parsed[3:]] == [
        (*[None] * 8, line) for line in list(EXPECTED_STATUS_BY_LINE)[3:]
    ]


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    # Synthetic test data, including the truncated last line.
    categories = [
        'Frames 8" to 12"',
        "Cups, Mugs",
        '"',
        '",",',
        "抹茶 🧸 ",
        'a"b,' * 20_000,
    ]
    rows = [
        (n, week(n), category, None, n + 0.5, None, n, 2**62)
        for n, category in enumerate(categories)
    ]
    content = io.StringIO()
    csv.writer(content).writerows(rows)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "shop.csv").write_bytes(
        f"{HEADER}\r\n{content.getvalue()}cut off".encode()
    )
    table = FolderTable(spark, f"{tmp_path}/rows")
    quarantine = FolderTable(spark, f"{tmp_path}/bad")
    load_extract(read_lines(spark, f"{tmp_path}/files"), table, quarantine)
    assert collect_sorted_rows(table.read()) == rows and collect_sorted_rows(
        quarantine.read()
    ) == [("bad_fields", "cut off")]


def test_publish_curve_counts_source_lines_and_quarantines_non_mondays(spark, tmp_path):
    lines = [f"1,{week(n)},a,b,,{n % 52},,1" for n in (0, *range(105))] + [
        "1,2016-01-05,a,b,,999,,1"
    ]
    table = FolderTable(spark, f"{tmp_path}/curve")
    quarantine = FolderTable(spark, f"{tmp_path}/bad")
    publish_curve_from_extract(
        spark.createDataFrame([(line,) for line in lines], "raw_line string"),
        table,
        quarantine,
        week(104),
    )
    curve = collect_sorted_rows(table.read())
    assert [row[2] for row in curve] == [2] + [1] * 103 + [0] * 104 and curve[10][
        1
    ] == 10 - 25.5
    assert collect_sorted_rows(quarantine.read()) == [("not_monday", lines[-1])]
