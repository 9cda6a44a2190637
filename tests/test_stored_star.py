"""Jobs on the stored star: reports equal the single jobs, the catalog equals plain SQL, sources are left alone."""

import os
import shutil

import pytest

from strata import jobs
from strata.plans import catalog
from strata.plans.reference import reference_sql
from strata.sources.schemas import GOLD, SOURCE_TABLES

from conftest import AS_OF
from support import duck


@pytest.fixture(scope="module")
def source(spark, odd_dir, tmp_path_factory):
    """A copy of the odd extracts, with the star built from it."""
    folder = tmp_path_factory.mktemp("extracts")
    for name in SOURCE_TABLES:
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), folder)
    jobs.build_gold(spark, str(folder))
    return folder


def test_catalog_equals_plain_sql(spark, source):
    con = duck(source)
    found = {(r.object_name, r.column_name): r for r in jobs.gold_data_catalog(spark, str(source)).collect()}
    assert len(found) == sum(len(s.fields) for s in GOLD.values())
    for table, schema in GOLD.items():
        for position, field in enumerate(schema.fields, 1):
            row, c = found[table, field.name], field.name
            sql = f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), min({c})::VARCHAR, max({c})::VARCHAR FROM ({reference_sql(table, AS_OF)})"
            figures = (row.row_count, row.null_count, row.distinct_count, row.min_value, row.max_value)
            assert figures == con.execute(sql).fetchone(), (table, c)
            assert (row.position, row.data_type) == (position, field.dataType.simpleString().upper())
            assert row.description == catalog.DESCRIPTIONS[table][c] != ""


def test_profile_covers_every_type(spark):
    from strata.operators.profile import profile_columns

    df = spark.sql(
        "SELECT * FROM VALUES (array('a, b'), map('k', 1), X'00', 1.50BD, 'B'), (array('a', 'b'), map('k', 2), X'01', 1.5BD, 'a'), "
        "(NULL, NULL, NULL, NULL, NULL) AS t(`list of`, pairs, bytes, amount, word)"
    )
    found = {r.column_name: (r.filled, r.distinct_values, r.min_value, r.max_value) for r in profile_columns(df).collect()}
    assert found["list of"] == (2, 2, None, None)
    assert found["pairs"] == (2, 2, None, None)
    assert found["bytes"][:2] == (2, 2)
    assert found["amount"] == (2, 1, "1.50", "1.50")
    assert found["word"] == (2, 2, "B", "a")
