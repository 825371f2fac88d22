"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fleetlog.plans import catalog
from fleetlog.plans.reference_sql import REFERENCE_SQL

from conftest import assert_same_rows, duck, duck_rows, spark_rows

# Columns left out of the comparison where the SQL cannot pin them: numbering among ties.
UNORDERED = {"load_event_logs": {"seq"}}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, dataset, request):
    import os

    from conftest import data_root

    tables = os.path.join(data_root(), dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"no {dataset} tables")
    job = getattr(catalog, name)
    df = job(spark, tables)
    cols = [c for c in df.columns if c not in UNORDERED.get(name, set())]
    _, got = spark_rows(df, cols)
    con = duck(tables)
    want = duck_rows(con, REFERENCE_SQL[name], cols)
    assert_same_rows(got, want)
