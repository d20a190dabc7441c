"""CSV exports stored as tables.  All rows are made up for the test."""

from __future__ import annotations

import csv

from partwise.plans.sources_jobs import ingest_csv_exports

MEMOS = [" two spaces ", 'say "hi", twice', "back\\slash\\", "line\nbreak", "line\r\nbreak", "NA", "null", "Ünï", "'", '"', "#1", "\ttab"]


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows(rows)


def test_lines_are_kept_exactly(spark, tmp_path):
    exports = tmp_path / "exports"
    (exports / "older.csv").mkdir(parents=True)
    write(exports / "older.csv" / "po_lines.csv", [["line_id"], [99]])
    write(exports / "notes.txt", [["line_id"], [98]])
    write(exports / "po_lines.csv", [["memo", "line_id", "rate", "quantity", "currency"]]
          + [[memo, i, 0.1 + i, 2 ** 53 + 1, "EUR"] for i, memo in enumerate(MEMOS)] + [["", 50, "", "", ""]] * 2)
    write(exports / "other.csv", [["line_id", "code"], [7, "007"]])
    for _ in range(2):
        rows = ingest_csv_exports(spark, str(exports), f"{tmp_path}/out").collect()
    lines = sorted((r for r in rows if r.table_name == "po_lines"), key=lambda r: int(r.line_id))
    assert [r.memo for r in lines] == MEMOS + [None, None]
    assert [r.rate for r in lines] == [0.1 + i for i in range(len(MEMOS))] + [None, None]
    assert lines[0].quantity == 2 ** 53 + 1 and lines[-1].quantity is None
    other, = (r for r in rows if r.table_name != "po_lines")
    assert (other.table_name, other.code, other.memo) == ("other", "007", None)
    assert spark.read.parquet(f"{tmp_path}/out/po_lines.parquet").schema["line_id"].dataType.simpleString() == "bigint"


def test_an_export_may_be_a_directory_of_parts(spark, tmp_path):
    lines = spark.createDataFrame([(i, memo, float(i)) for i, memo in enumerate(MEMOS * 5)], "line_id long, memo string, rate double")
    (lines.repartition(6).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "exports/po_lines.csv")))
    rows = ingest_csv_exports(spark, str(tmp_path / "exports"), f"{tmp_path}/out").select("line_id", "memo", "rate").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, lines.collect()))
