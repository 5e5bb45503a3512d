"""The keyed store before, during and after upserts and compactions. Rows are made up."""

import tempfile

import pytest

from gaugeline.plans.store import CLICK_STORE_COMPACTION_SQL, click_store_compaction
from tests.oracle import assert_same_rows


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id string, value int, version int")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_compaction_of_the_click_store(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(click_store_compaction(spark, root), CLICK_STORE_COMPACTION_SQL, root)
