"""Compare each raw-document query with a brute-force Python reference implementation."""

import pytest

from stumpline.queries.catalog import all_queries
from tests.support.by_hand import RawData, raw_data
from tests.support.compare import assert_same_rows

QUERIES = {
    name: query for name, query in all_queries().items() if hasattr(RawData, name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), getattr(raw_data(data_dir), name)()
    )
