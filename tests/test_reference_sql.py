import os

import pytest

from syllabus.plans import queries
from syllabus.plans.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, name, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = spark_rows(getattr(queries, name)(spark, folder))
    expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert got == expected, (
        f"only in spark: {list((got - expected).items())[:3]}; "
        f"only in sql: {list((expected - got).items())[:3]}")
