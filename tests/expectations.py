"""Validate a query result against its reference SQL, brute-force model or error bounds."""

from paddock import catalog
from tests.models import bounds, feeding, frames, placement, published
from tests.support import Tables, assert_same_rows, to_tuples

STATEMENTS = catalog.discover_sql_statements()


def assert_query_result(query_name, result, data_dir, n_deliveries=2):
    """Assert that the Arrow table ``result`` is the correct output of ``query_name`` for the tables in ``data_dir``."""
    tables = Tables(data_dir, n_deliveries)
    rows = to_tuples(result)
    if query_name in STATEMENTS:
        expected = tables.sql(STATEMENTS[query_name])
        assert [(f.name, f.type) for f in result.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        assert_same_rows(rows, to_tuples(expected))
    elif hasattr(bounds, query_name):
        getattr(bounds, query_name)(tables, rows)
    else:
        modules = (feeding, frames, placement, published)
        (model,) = {
            getattr(module, query_name)
            for module in modules
            if hasattr(module, query_name)
        }
        assert_same_rows(rows, model(tables))
