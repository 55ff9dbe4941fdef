"""Report layouts and export: column order and headings of the four reports.

The headings are the reports' own Chinese column titles, given here in report order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from landtake.sources import xlsx

# Field and pond report: column -> heading, in report order.
LAND_REPORT = [
    ("num", "编号"), ("type", "作物类型编号"), ("type_name", "作物类型"), ("price", "单价（平方米）"),
    ("area", "面积"), ("area_money", "土地补偿款"), ("members_price", "人口补偿"), ("sum_money", "总补偿"),
    ("id", "户主身份证"), ("owner_name", "户主"), ("members", "该户人口"), ("phone", "联系电话"),
    ("address", "地址"),
]

# House report: column -> heading, in report order.
HOUSE_REPORT = [
    ("num", "编号"), ("type", "房屋类型编号"), ("type_name", "房屋类型"), ("price", "单价（平方米）"),
    ("floor", "层数"), ("area_money", "补偿款"), ("members_price", "人头费"), ("sum_money", "总价"),
    ("area", "面积"), ("id", "户主身份证"), ("owner_name", "户主"), ("members", "该户人口"),
    ("phone", "联系电话"), ("address", "地址"),
]

# Owner totals report: column -> heading, in report order.
TOTALS_REPORT = [
    ("id", "身份证"), ("name", "姓名"), ("house_money", "房屋补偿款"), ("field_money", "农田补偿款"),
    ("pond_money", "池塘补偿款"),
]

LAYOUTS = {"field": LAND_REPORT, "pond": LAND_REPORT, "house": HOUSE_REPORT, "owner_totals": TOTALS_REPORT}


def to_report(df: DataFrame, layout: list[tuple[str, str]]) -> DataFrame:
    """The report's columns in report order, geometry dropped, under their column names."""
    return df.select(*[c for c, _ in layout])


#: Blanks around a value stay, and quotes are doubled as spreadsheets expect.
EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_report(df: DataFrame, path: str, layout: list[tuple[str, str]], fmt: str = "csv") -> None:
    """Writes a report with one heading row: CSV part files or one workbook per partition."""
    rows = to_report(df, layout)
    headings = [h for _, h in layout]
    if fmt == "csv":
        rows.toDF(*headings).write.mode("errorifexists").option("header", True) \
            .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "\"\"").options(**EXACT).csv(path)
    elif fmt == "xlsx":
        xlsx.register(rows.sparkSession)
        rows.write.format(xlsx.FORMAT).option("path", path).option("headings", json.dumps(headings)) \
            .mode("append").save()
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_csv_report(spark, path: str, layout: list[tuple[str, str]]) -> DataFrame:
    """Reads a CSV report back with every cell as text, renamed to its column names."""
    df = spark.read.option("header", True).option("encoding", "UTF-8").option("multiLine", True).options(**EXACT).csv(path)
    return df.toDF(*[c for c, _ in layout])
