"""Corpus jobs over the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Every job except search returns one row per document, with large texts and token ids replaced by
their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.llm.boosting import Forest
from tellsign.llm.bpe import load_vocabulary, round_trip, token_count
from tellsign.llm.exact_dedup import mark_exact_duplicates
from tellsign.llm.fingerprints import fingerprint, fingerprint_similarity
from tellsign.llm.identifiers import IDENTIFIER_TYPES
from tellsign.llm.language import identify_language, train_language_model
from tellsign.llm.mixing import plan_mix
from tellsign.llm.periodic_runs import find_runs, longest_run
from tellsign.llm.pii import sanitise
from tellsign.llm.quality import score_quality, train_quality_model
from tellsign.llm.rows import assign_fold, text_or_empty
from tellsign.llm.search import rank_documents
from tellsign.llm.sharding import ShardedCorpus, reshard
from tellsign.llm.simhash import group_near_duplicates
from tellsign.llm.toxicity import score_toxicity, train_toxicity_model
from tellsign.operators.ordered import sort_with_totals
from tellsign.sources.parquet import get_table_path
from tellsign.sources.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster, linking hashes within Hamming distance 3."""
    return group_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _label_is_held_out()
    labels = spark.read.parquet(get_table_path(data_dir, "labels")).filter(~held_out)
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item by lexical similarity."""
    items = spark.read.parquet(get_table_path(data_dir, "benchmark"))
    return rank_documents(read_documents(spark, data_dir), items)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 4) == 2
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: identifiers and the terms that could disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a mix with round-robin source weights of 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, round_robin_weights(docs)).usage()


def token_digests(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(read_documents(spark, data_dir), ranks_file).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out test set."""
    labels = docs.sparkSession.read.parquet(get_table_path(data_dir, "labels"))
    return train_quality_model(docs, labels.filter(~_label_is_held_out()))


def round_robin_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to the sources, sorted by name, nulls last."""
    sources_df = materialize(docs.select("source").distinct())
    ranked_df = sort_with_totals(
        sources_df, [F.isnull("source"), "source"], {"rank": F.lit(1)}
    )
    return ranked_df.select(
        "source", ((F.col("rank") - 1) % max_weight + 1).alias("weight")
    )


def tokenize_with_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return each row's id, packed ``token_ids``, token count, and encoded and decoded digests."""
    round_trip_df = docs.select(
        "doc_id", round_trip("text", load_vocabulary(ranks_file)).alias("both")
    )
    return round_trip_df.select(
        "doc_id",
        token_count("both.token_ids").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
        "both.token_ids",
    )


def compute_edit_similarity(versions_df: DataFrame) -> DataFrame:
    """Return the fingerprints of each row's ``text`` and ``edited`` columns and their similarity.

    ``near_next`` is the similarity to ``next_text``, a baseline for unrelated text. Null text is
    treated as empty, texts are never truncated, and every row is returned regardless of its id.
    """
    fingerprints_df = versions_df.select(
        "doc_id",
        F.length(text_or_empty("text")).cast("long").alias("n_chars"),
        F.sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        *[
            fingerprint(name).alias(f"of_{name}")
            for name in ("text", "edited", "next_text")
        ],
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.array_join(F.col("of_text").cast("array<string>"), ",").alias("fingerprint"),
        F.array_join(F.col("of_edited").cast("array<string>"), ",").alias(
            "edited_fingerprint"
        ),
        fingerprint_similarity("of_text", "of_edited").alias("near_edited"),
        fingerprint_similarity("of_text", "of_next_text").alias("near_next"),
    )


def rebalance_shards(
    corpus: ShardedCorpus, output_dir: str, num_shards: int
) -> DataFrame:
    """Reshard a corpus to near-equal byte sizes, then read back each row's shard and slot."""
    resharded = reshard(corpus, output_dir, corpus.even_capacities(num_shards))
    return resharded.rows().select(
        "doc_id",
        "size",
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each row's id, run count, longest run, and digests of its runs and collapsed text.

    The four longest-run columns are null if a row has no periodic runs; the digests are never null.
    """
    longest = longest_run("runs")
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run["length"], run.period),
    )
    return find_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.call_function("div", 1000 * longest["length"], longest.period).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _label_is_held_out() -> Column:
    return assign_fold("doc_id", 5) == 0
