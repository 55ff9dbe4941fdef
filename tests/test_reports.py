import glob

from pyspark.sql import functions as F

from landtake.plans.reports import LAND_REPORT, TOTALS_REPORT, read_csv_report, write_report
from landtake.sources import xlsx


def test_csv_and_xlsx_round_trip(spark, scratch_dir):
    # Made-up owner rows: an id with leading zeros, Chinese text, NULLs.
    rows = [("000000000000000123", "张三", 10.5, None, 3.0), ("900100194606227848", None, None, 2.0, None)]
    df = spark.createDataFrame(rows, "id string, name string, house_money double, field_money double, pond_money double")
    write_report(df.repartition(2), f"{scratch_dir}/csv", TOTALS_REPORT, "csv")
    write_report(df.repartition(2), f"{scratch_dir}/xlsx", TOTALS_REPORT, "xlsx")
    header = open(glob.glob(f"{scratch_dir}/csv/part-*.csv")[0], encoding="utf-8").readline().strip()
    assert header == "身份证,姓名,房屋补偿款,农田补偿款,池塘补偿款"
    back = {r["id"]: r for r in read_csv_report(spark, f"{scratch_dir}/csv", TOTALS_REPORT).collect()}
    assert set(back) == {"000000000000000123", "900100194606227848"}
    assert back["000000000000000123"]["field_money"] is None
    books = sorted(glob.glob(f"{scratch_dir}/xlsx/*.xlsx"))
    assert books
    cells = [row for b in books for row in xlsx.read_workbook(b)[1:]]
    assert all(xlsx.read_workbook(b)[0] == [h for _, h in TOTALS_REPORT] for b in books)
    assert sorted(c[0] for c in cells) == ["000000000000000123", "900100194606227848"]


def test_empty_report_keeps_heading(spark, scratch_dir):
    df = spark.createDataFrame([], ", ".join(f"{c} string" for c, _ in LAND_REPORT))
    write_report(df, f"{scratch_dir}/x", LAND_REPORT, "xlsx")
    books = glob.glob(f"{scratch_dir}/x/*.xlsx")
    assert len(books) == 1 and xlsx.read_workbook(books[0]) == [[h for _, h in LAND_REPORT]]


def test_workbook_splits_at_row_limit(tmp_path):
    paths = xlsx.write_workbooks(iter([(i,) for i in range(5)]), str(tmp_path), "p", ["n"], max_rows=3)
    assert len(paths) == 3
    assert [len(xlsx.read_workbook(p)) for p in paths] == [3, 3, 2]
