"""Plan shape: spatial joins are equi-joins on grid cells, never nested loops or products."""

import re

from landtake import load_inputs
from landtake.plans import faults, ledgers


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_plans_have_no_nested_loops(spark, data_dir):
    inp = load_inputs(spark, str(data_dir / "sf0.001"))
    for asset in ("field", "house"):
        text = plan_text(ledgers.ledger(inp, asset))
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_fault_report_reads_no_needless_column(spark, data_dir):
    text = plan_text(faults.fault_report(load_inputs(spark, str(data_dir / "sf0.001")), "field"))
    read = set(re.findall(r"ReadSchema: struct<([^>]*)>", text))
    assert read == {"num:string,id:string,type:string", "type:string", "id:string", "num:string,geom:binary"}
