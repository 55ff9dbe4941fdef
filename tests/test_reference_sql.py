"""Jobs whose result SQL can state exactly, compared with that SQL run in DuckDB."""

import duckdb
import pytest

from landtake import queries
from landtake.plans.oracle import STATEMENTS

TABLES = ["owners", "field_register", "pond_register", "house_register", "field_types", "pond_types",
          "house_types", "field_parcels", "pond_parcels", "house_footprints", "roads"]


def canon(rows):
    def key(v):
        return (v is None, str(v))
    return sorted((tuple(bytes(x) if isinstance(x, (bytes, bytearray, memoryview)) else x for x in r) for r in rows),
                  key=lambda t: tuple(key(v) for v in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = data_dir / folder
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base / (t + '.parquet')}')")
    expected = con.execute(STATEMENTS[name]).fetchall()
    df = getattr(queries, name)(spark, str(base))
    got = [tuple(r) for r in df.collect()]
    assert canon(got) == canon(expected)
