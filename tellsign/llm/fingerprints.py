"""Document fingerprints based on a homomorphic multiset hash, supporting addition and subtraction.

Each paragraph (non-empty line) is hashed with SHAKE128 to a vector of ``FINGERPRINT_DIMENSIONS``
small odd integers. A fingerprint is the sum of those vectors modulo 2 ** 32, stored as an
``array<int>`` (the lattice hash of Bellare and Micciancio, 1997). As a result:

- Texts with the same multiset of paragraphs have the same fingerprint, regardless of order.
- Paragraph inserts and deletes can be applied incrementally, without reading the rest of the text.
- The vectors are zero-centered, so the cosine similarity of two fingerprints estimates overlap.

Null or empty text maps to the zero vector, texts are never truncated, and empty input produces
empty output. The hash is wide enough to rule out accidental collisions, but is not designed to
resist adversarial ones.
"""

from collections import Counter
from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName
from tellsign.llm.rows import named
from tellsign.llm.workers import map_texts

FINGERPRINT_DIMENSIONS = 128

_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column."""
    return map_texts(_compute_fingerprints, text, "array<int>")


def add(left: ColumnOrName, right: ColumnOrName, multiplier: int = 1) -> Column:
    """Add two fingerprints element-wise, or subtract ``right`` with ``multiplier=-1``."""
    return F.zip_with(
        left, right, lambda a, b: _wrap_to_int32(a + b.cast("long") * multiplier)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints score 1, and the zero vector scores 0 against any other fingerprint. The
    standard error is at most ``1 / sqrt(FINGERPRINT_DIMENSIONS)``.
    """
    left_norm_sq = _dot_product(left, left)
    dot = _dot_product(left, right)
    right_norm_sq = _dot_product(right, right)
    cosine = F.coalesce(
        F.try_divide(dot, F.sqrt(left_norm_sq * right_norm_sq)), F.lit(0.0)
    )
    clamped = F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    return F.when(F.equal_null(left, right), 1.0).otherwise(clamped)


def with_fingerprints(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(text_col))


def sum_fingerprints(fingerprints_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``fingerprint`` per group, such as a shard, or over the whole table if no keys are given.

    This allows two copies of a corpus to be compared without sorting. Partial aggregation runs in
    each task, so groups can be of any size. Null is a valid key, and null fingerprints count as 0.
    """
    sums = F.array(
        *[F.sum(F.col("fingerprint")[dim]) for dim in range(FINGERPRINT_DIMENSIONS)]
    )
    total = F.transform(sums, lambda x: _wrap_to_int32(F.coalesce(x, F.lit(0))))
    return fingerprints_df.groupBy(*map(named, keys)).agg(total.alias("fingerprint"))


def apply_edits(
    fingerprints_df: DataFrame, edits: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Update each id's ``fingerprint`` without reading its text. Unknown ids start from zero.

    Args:
        edits: The id column plus the ``inserted`` and ``deleted`` paragraphs, both nullable. A
            document may have any number of edits, and their order does not matter.
    """
    delta = add(fingerprint("inserted"), fingerprint("deleted"), -1).alias(
        "fingerprint"
    )
    combined_df = fingerprints_df.select(named(id_col), "fingerprint").union(
        edits.select(named(id_col), delta)
    )
    return sum_fingerprints(combined_df, [id_col])


def _wrap_to_int32(value: Column) -> Column:
    """Reduce a long modulo 2 ** 32 to a signed int."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def _dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), FINGERPRINT_DIMENSIONS), np.int64)
    for total, text in zip(sums, texts.to_pylist()):
        paragraph_counts = list(Counter(filter(None, text.splitlines())).items())
        for start in range(0, len(paragraph_counts), _PARAGRAPH_BATCH_SIZE):
            paragraphs, counts = zip(
                *paragraph_counts[start : start + _PARAGRAPH_BATCH_SIZE]
            )
            digests = b"".join(
                shake_128(paragraph).digest(FINGERPRINT_DIMENSIONS)
                for paragraph in paragraphs
            )
            vectors = np.frombuffer(digests, np.int8).reshape(
                -1, FINGERPRINT_DIMENSIONS
            )
            total += 2 * (np.array(counts) @ vectors) + sum(counts)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * FINGERPRINT_DIMENSIONS
    return pa.ListArray.from_arrays(offsets, sums.astype(np.int32).ravel())
