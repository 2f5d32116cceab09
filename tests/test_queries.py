"""Check every query against its expected rows in five input scenarios.

* sample: the sample tables, with default settings.
* sliced: edge-case tables with skewed keys split into very small slices.
* batched: different edge-case tables, streamed in five micro-batches to trigger a state table snapshot.
* backlog: the edge-case tables in one delivery, which order-dependent streams split into smaller batches.
* empty: tables without rows.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from paddock import catalog
from paddock.operators.slicing import SLICE_ROWS_SETTING
from paddock.sources.outputs import KeyedTable
from paddock.streaming.replay import DELIVERIES_SETTING
from paddock.streaming.runner import BATCH_BYTES_SETTING, BATCH_ROWS_SETTING
from tests.expectations import assert_query_result
from tests.odd_tables import write_edge_case_tables

QUERIES = catalog.discover_queries()
SETTINGS = {
    "sample": {},
    "sliced": {SLICE_ROWS_SETTING: "20"},
    "batched": {DELIVERIES_SETTING: "5", BATCH_BYTES_SETTING: "1"},
    "backlog": {DELIVERIES_SETTING: "1", BATCH_ROWS_SETTING: "250"},
    "empty": {},
}
# Both settings apply to these queries, and their deliveries already produce five micro-batches.
OUT_OF_ORDER_QUERIES = ("feed_live_arrival_stream", "feed_out_of_order_stream")
QUERIES_BY_KIND = {
    "batched": [name for name in QUERIES if name.endswith("_stream")],
    "backlog": [
        "feeder_job_stream",
        "feed_hold_until_animal_stream",
        "schema_upgrade_stream",
        "zoo_totals_stream",
    ],
}
CASES = [
    (kind, name) for kind in SETTINGS for name in QUERIES_BY_KIND.get(kind, QUERIES)
]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "sliced": odd_dir,
        "batched": write_edge_case_tables(
            tmp_path_factory.mktemp("batched"), seed=8, n_files=5
        ),
        "backlog": odd_dir,
        "empty": write_edge_case_tables(
            tmp_path_factory.mktemp("empty"), seed=9, n_rows=0
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Queries run concurrently because small inputs leave most cores idle."""

    def run_query(kind, name):
        session = spark.newSession()
        for setting in SETTINGS[kind].items():
            session.conf.set(*setting)
        if name in OUT_OF_ORDER_QUERIES:
            session.conf.unset(BATCH_BYTES_SETTING)
        return QUERIES[name](session, folders[kind]).toArrow()

    # Start the callback server up front: the first foreachBatch would start it lazily, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(KeyedTable, "COMPACT_EVERY", 3)
        yield {
            (case["kind"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("kind", "name"), CASES)
def test_query_returns_expected_rows(results, folders, kind, name):
    result = results[kind, name].result()
    assert result.num_rows > 0 or kind == "empty"
    assert_query_result(
        name, result, folders[kind], int(SETTINGS[kind].get(DELIVERIES_SETTING, 2))
    )
