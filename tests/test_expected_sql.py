"""Each query with an expected-result statement returns what DuckDB returns for
it over the same tables."""

import pytest

from orbitlake.plans import (
    audit,
    audit_sql,
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    landing,
    landing_sql,
    monitoring,
    monitoring_sql,
    registry,
    registry_sql,
    training,
    training_sql,
)
from orbitlake.streaming import jobs as streaming
from tests.compare import assert_same, duck
from tests.conftest import data_dir

MODULES = [
    (audit, audit_sql),
    (ingest, ingest_sql),
    (landing, landing_sql),
    (monitoring, monitoring_sql),
    (dashboard, dashboard_sql),
    (registry, registry_sql),
    (training, training_sql),
]

CASES = []
for module, sql_module in MODULES:
    for name, sql in sql_module.EXPECTED_SQL.items():
        fn = getattr(module, name, None) or getattr(streaming, name)
        CASES.append(pytest.param(fn, sql, id=name))


FOLDERS = ["sf0.01", "odd"]
_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(data_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query, sql", CASES)
def test_matches_expected_sql(spark, folder, query, sql):
    assert_same(query(spark, data_dir(folder)), connection(folder), sql)
