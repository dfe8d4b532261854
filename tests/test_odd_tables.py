"""Every query runs on the small table set with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from churnlend.plans import queries


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


def test_merge_refuses_a_feed_with_repeated_keys(spark, odd):
    from churnlend.operators.maintenance import key_violations
    from churnlend.sources.tables import read_table

    feed = read_table(spark, odd, "updated_list")
    if key_violations(feed).count() == 0:
        pytest.skip("feed has no repeated keys")
    with pytest.raises(ValueError):
        queries.sync_accounts(spark, odd)
