"""Autocorrelation and peak detection for many event series at once.

Each series is reduced to one bit per time bin before the shuffle and packed into 64-bit words.
A shift, bitwise AND and popcount then compare 64 bins in one step. Words are partitioned by series
and time segment, which avoids a self-join of events and spreads a long series across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.operators.slices import repartition_by_size
from tellsign.operators.tables import filter_not_null

_WORD_BITS = 64
# Segment length in multiples of the maximum lag. Words within the first multiple are shuffled twice.
_LAGS_PER_SEGMENT = 16


def build_occupancy_bitmaps(
    events: DataFrame, keys: Sequence[str], time_bin: Column
) -> DataFrame:
    """Encode each series as a sparse bitmap, with a ``word`` index and ``bits`` for occupied bins.

    Multiple events in a bin count as one. Events with a null key or bin are dropped.
    """
    binned_events = filter_not_null(
        events.select(*keys, time_bin.cast("bigint").alias("_cell")), *keys, "_cell"
    )
    bit_offset = F.pmod("_cell", F.lit(_WORD_BITS))
    word_index = F.call_function("div", F.col("_cell") - bit_offset, F.lit(_WORD_BITS))
    bit_mask = _shift_bits("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    return binned_events.groupBy(*keys, word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def correlogram(bitmaps: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Count the ``pairs`` of occupied bins in each series at each ``lag`` from 1 to ``max_lag``.

    Lags with no pairs are omitted, and a series has at most ``max_lag`` rows.

    Args:
        bitmaps: The materialized output of :func:`build_occupancy_bitmaps`.
    """
    if max_lag < 1:
        raise ValueError("the longest lag must be at least one cell")
    shift = F.col("shift")
    lag = F.col("apart") + F.col("shift")
    aligned_bits = F.when(
        shift >= 0, _shift_bits("shiftrightunsigned", F.col("later"), shift)
    ).otherwise(_shift_bits("shiftleft", F.col("later"), -shift))
    common_bits = F.col("bits").bitwiseAND(aligned_bits)
    return (
        _join_word_pairs(
            filter_not_null(bitmaps, *keys),
            keys,
            (max_lag + _WORD_BITS - 1) // _WORD_BITS,
        )
        .filter((F.col("apart") > 0) | (F.bit_count("bits") > 1))
        .withColumn("shift", F.explode(F.sequence("least_shift", "most_shift")))
        .filter((common_bits != 0) & lag.between(1, max_lag))
        .groupBy(*keys, lag.cast("bigint").alias("lag"))
        .agg(F.sum(F.bit_count(common_bits)).alias("pairs"))
    )


def find_peaks(
    lag_counts: DataFrame, keys: Sequence[str], jitter: int, flank: int
) -> DataFrame:
    """Find the local maxima of a :func:`correlogram` within ``jitter``, each with a ``score``.

    ``observed`` counts the pairs within ``jitter`` of the lag, and ``expected`` is the baseline
    estimated from the higher of its two flanks. Slopes and steps, such as those caused by bursts
    and office hours, therefore do not score as peaks. The score is the difference after the Anscombe
    transform, which stabilizes the standard deviation of a count at about 1.

    Args:
        jitter: The number of bins on either side that belong to a peak.
        flank: The number of bins beyond those used for the baseline. Short lags use narrower flanks
            that end before the next harmonic's peak; lags with no room for a flank are dropped.
    """
    if jitter < 0 or flank < 1:
        raise ValueError(
            "the jitter must not be negative, and a flank has at least one cell"
        )
    lag_window = Window.partitionBy(*keys).orderBy("lag")
    peak_width = 2 * jitter + 1

    def sum_pairs_between(lower: int, upper: int) -> Column:
        return F.coalesce(
            F.sum("pairs").over(lag_window.rangeBetween(lower, upper)), F.lit(0)
        )

    max_flank_counts = [
        F.greatest(
            sum_pairs_between(-end, -jitter - 1), sum_pairs_between(jitter + 1, end)
        )
        for end in range(jitter + 1, jitter + flank + 1)
    ]
    lag_stats = lag_counts.select(
        *keys,
        "lag",
        (
            F.col("pairs")
            == F.max("pairs").over(lag_window.rangeBetween(-jitter, jitter))
        ).alias("top"),
        sum_pairs_between(-jitter, jitter).alias("observed"),
        F.array(*max_flank_counts).alias("by_width"),
    )
    flank_width = F.least(F.col("lag") - peak_width, F.lit(flank)).cast("int")
    return (
        lag_stats.filter(F.col("top") & (flank_width > 0))
        .withColumn(
            "expected", F.get("by_width", flank_width - 1) * peak_width / flank_width
        )
        .withColumn(
            "score", _anscombe_transform("observed") - _anscombe_transform("expected")
        )
        .drop("top", "by_width")
    )


def _join_word_pairs(
    bitmaps: DataFrame, keys: Sequence[str], max_word_lag: int
) -> DataFrame:
    """Pair each word's ``bits`` with the ``later`` bits of words 0 to ``max_word_lag`` ahead.

    ``apart`` is the offset between the two words in bins. Their bits can only overlap at shifts from
    ``least_shift`` to ``most_shift``, which is a single shift if each word has one bit set.
    """
    word_index = F.col("word")
    bit_string = F.bin("bits")
    segment_length = max_word_lag * _LAGS_PER_SEGMENT
    segment_start = word_index - F.pmod(word_index, F.lit(segment_length))
    overlapping_segments = F.when(
        word_index - segment_start < max_word_lag,
        F.array(segment_start, segment_start - segment_length),
    )
    segmented = bitmaps.select(
        *keys,
        "word",
        "bits",
        (F.length(bit_string) - F.length(F.rtrim(bit_string, F.lit("0")))).alias(
            "_lowest"
        ),
        (F.length(bit_string) - 1).alias("_highest"),
        F.explode(overlapping_segments.otherwise(F.array(segment_start))).alias(
            "_stretch"
        ),
    )
    partition_keys = [*keys, "_stretch"]
    lookahead_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("word")
        .rangeBetween(0, max_word_lag)
    )
    nearby_words = F.collect_list(F.struct("word", "bits", "_lowest", "_highest")).over(
        lookahead_window
    )
    other_word = F.col("_other")
    return (
        repartition_by_size(segmented, partition_keys, bitmaps.count())
        .withColumn("_nearby", nearby_words)
        .filter(segment_start == F.col("_stretch"))
        .withColumn("_other", F.explode("_nearby"))
        .select(
            *keys,
            "bits",
            other_word["bits"].alias("later"),
            ((other_word["word"] - word_index) * _WORD_BITS).alias("apart"),
            (other_word["_lowest"] - F.col("_highest")).alias("least_shift"),
            (other_word["_highest"] - F.col("_lowest")).alias("most_shift"),
        )
    )


def _shift_bits(function_name: str, bits: Column, num_bits: Column) -> Column:
    # Only the SQL shift functions accept a column as the shift amount.
    return F.call_function(function_name, bits, num_bits.cast("int"))


def _anscombe_transform(count_col: str) -> Column:
    return 2 * F.sqrt(F.col(count_col) + 3 / 8)
