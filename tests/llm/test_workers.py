"""Tests that Python workers keep memory overhead outside the executor heap low."""

import pyarrow as pa

from tellsign.llm.workers import map_texts
from tests.support import assert_rows, create_df


def test_workers_use_system_allocator_for_arrow_memory(spark):
    def get_allocator_name(texts):
        return pa.array([pa.default_memory_pool().backend_name] * len(texts))

    texts_df = create_df(spark, "text string", [("one",), (None,)])
    assert_rows(
        texts_df.select(map_texts(get_allocator_name, "text", "string")),
        [("system",)] * 2,
    )
