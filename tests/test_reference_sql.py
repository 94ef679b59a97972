"""Jobs compared row for row with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from duckdb_comparison import assert_same_rows


LINEAGE_CASES = ["lineage_extract", "table_last_written", "job_cost_by_table"]


@pytest.mark.parametrize("name", LINEAGE_CASES)
def test_lineage_matches_sql(spark, sf001, tmp_path, name):
    from tollgate.plans import lineage

    sql = {"lineage_extract": lineage.LINEAGE_EDGES_SQL, "table_last_written": lineage.LAST_WRITTEN_SQL,
           "job_cost_by_table": lineage.COST_BY_TABLE_SQL}[name]
    if name == "lineage_extract":
        df = lineage.lineage_extract(spark, sf001, str(tmp_path / "edges"))
    else:
        df = getattr(lineage, name)(spark, sf001)
    assert_same_rows(df, sf001, sql)
