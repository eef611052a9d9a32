"""Queries compared with the DuckDB SQL that states their results."""

import pytest

from compare import diff, duckdb_rows, normalize
from sensorlake.plans import archive, messages, storage, streams
from sensorlake.plans.expected_sql import ORACLES

MODULES = (messages, archive, storage, streams)
# Streaming queries are compared with their batch counterparts in test_streaming.
BATCH_ORACLES = sorted(name for name in ORACLES if not hasattr(streams, name))


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_ORACLES)
def test_query_matches_expected_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = normalize(duckdb_rows(data_dir, ORACLES[name]))
    actual = normalize(_query(name)(spark, data_dir).collect())
    assert actual == expected, diff(expected, actual)
