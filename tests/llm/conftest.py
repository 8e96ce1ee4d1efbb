import pytest

from patchscope.llm.shared import short_batches


@pytest.fixture(autouse=True)
def batches(spark):
    short_batches(spark)
