"""Test data skew where a third of the rows are identical, ID included, so hash partitioning cannot spread them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellsign.llm.exact_dedup import mark_exact_duplicates
from tellsign.llm.mixing import plan_mix
from tellsign.llm.sharding import write_shards
from tests.llm.corpora import documents, generate_text
from tests.support import LARGE_DATA_CONF, assert_rows, create_df, collect_rows

NUM_DUPLICATES = 400
ROWS = [(n, generate_text(n, 12)) for n in range(1, 2 * NUM_DUPLICATES + 1)] + [
    (None, generate_text(0, 12))
] * NUM_DUPLICATES


@pytest.fixture(scope="module")
def docs(spark):
    """Return the skewed DataFrame in a session with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in (LARGE_DATA_CONF | no_coalesce_conf).items():
        session.conf.set(key, value)
    return documents(session, ROWS).repartition(8)


def test_mark_exact_duplicates_spreads_identical_rows_across_partitions(docs):
    marked = mark_exact_duplicates(docs).select(
        "doc_id", "group_size", F.spark_partition_id()
    )
    partition_counts = Counter(
        partition_id
        for doc_id, size, partition_id in collect_rows(marked)
        if size == NUM_DUPLICATES
    )
    assert (
        partition_counts.total() == NUM_DUPLICATES
        and max(partition_counts.values()) < 0.6 * NUM_DUPLICATES
    )


def test_sharding_spreads_identical_rows_across_files(docs, tmp_path):
    corpus = write_shards(docs, str(tmp_path / "shards"), 3)
    assert max(file.rows for file in corpus.files) < 0.6 * NUM_DUPLICATES
    assert_rows(corpus.rows().select("doc_id", "text"), ROWS)


def test_mix_interleaves_identical_rows_regardless_of_partitioning(docs):
    def collect_mixed_ids(df) -> list[int | None]:
        weights = create_df(
            df.sparkSession, "source string, weight double", [(None, 1.0)]
        )
        return [
            doc_id
            for (doc_id,) in collect_rows(
                plan_mix(df, weights).documents().select("doc_id")
            )
        ]

    mixed_ids = collect_mixed_ids(docs)
    assert Counter(mixed_ids) == Counter(doc_id for doc_id, _ in ROWS)
    for start in range(0, len(mixed_ids), 300):
        assert 70 < mixed_ids[start : start + 300].count(None) < 130
    assert collect_mixed_ids(docs.repartition(3)) == mixed_ids
