"""CLI for running the corpus operators on Parquet data: ``python -m tellsign.llm --help``.

Commands never overwrite data, so the output directory must not already exist.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tellsign.llm.bpe import load_vocabulary, tokenize
from tellsign.llm.exact_dedup import drop_exact_duplicates
from tellsign.llm.fingerprints import with_fingerprints
from tellsign.llm.language import LanguageModel, count_contexts, identify_language
from tellsign.llm.mixing import plan_mix
from tellsign.llm.periodic_runs import MIN_WORDS, collapse_runs
from tellsign.llm.pigeonring import PigeonringConfig
from tellsign.llm.pii import DisclosurePolicy, sanitise
from tellsign.llm.quality import (
    MIN_SCORE,
    drop_low_quality,
    forest_from_table,
    forest_to_table,
    train_quality_model,
)
from tellsign.llm.revisits import resolve_revisits
from tellsign.llm.search import rank_documents
from tellsign.llm.sharding import open_shards, reshard, write_shards
from tellsign.llm.simhash import drop_near_duplicates
from tellsign.llm.toxicity import (
    MIN_TOXIC_SCORE,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from tellsign.llm.warc import read_warc
from tellsign.session import build_session


class Command(NamedTuple):
    """A subcommand handler and its ``argparse`` options.

    The handler returns a DataFrame to write, or None if it writes its own output.
    """

    step: Callable[[SparkSession, Namespace], DataFrame | None]
    options: dict[str, dict]


COMMANDS: dict[str, Command] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(
        prog="tellsign.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="table or folder to read")
        subparser.add_argument("--output", required=True, help="new folder to write")
        for option, kwargs in options.items():
            subparser.add_argument("--" + option.replace("_", "-"), **kwargs)
    args = parser.parse_args(argv)
    result_df = COMMANDS[args.command].step(
        build_session(f"tellsign.llm {args.command}"), args
    )
    if result_df is not None:
        result_df.write.parquet(args.output)


def _register_command(name: str, **options: dict) -> Callable:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


def _required_option(help_text: str, arg_type: type = str) -> dict:
    return {"required": True, "type": arg_type, "help": help_text}


def _option_with_default(default: float, help_text: str) -> dict:
    return {
        "default": default,
        "type": type(default),
        "help": f"{help_text}; default: {default}",
    }


@_register_command("revisits")
def _resolve_revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve not-modified WARC revisit records to their original content."""
    return resolve_revisits(read_warc(spark, args.input))


@_register_command("exact-dedup")
def _exact_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(spark.read.parquet(args.input))


@_register_command(
    "near-dedup",
    max_distance=_option_with_default(
        PigeonringConfig.max_distance, "bits that may differ"
    ),
)
def _near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove near-duplicates, keeping one document per SimHash cluster."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), ring=PigeonringConfig(args.max_distance)
    )


@_register_command("fingerprint")
def _fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a fingerprint that is independent of paragraph order."""
    return with_fingerprints(spark.read.parquet(args.input))


@_register_command(
    "train-quality", labels=_required_option("table of doc_id and quality")
)
def _train_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a quality model on labeled documents."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    return forest_to_table(spark, train_quality_model(docs, labels))


@_register_command(
    "quality",
    model=_required_option("output of train-quality"),
    min_score=_option_with_default(MIN_SCORE, "lowest score to keep"),
)
def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter out low-quality documents using a trained model."""
    model = forest_from_table(spark.read.parquet(args.model))
    return drop_low_quality(
        spark.read.parquet(args.input), model, min_score=args.min_score
    )


@_register_command(
    "train-toxicity", labels=_required_option("table of doc_id and toxic")
)
def _train_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a toxicity model on labeled documents."""
    docs = spark.read.parquet(args.input)
    labels = spark.read.parquet(args.labels)
    return train_toxicity_model(docs, labels).to_table(spark)


@_register_command(
    "toxicity",
    model={
        "help": "output of train-toxicity; default: common English insults and threats"
    },
    min_score=_option_with_default(MIN_TOXIC_SCORE, "lowest score to drop"),
)
def _toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter out toxic documents, such as those containing insults or threats."""
    model = ToxicityModel()
    if args.model:
        model = ToxicityModel.from_table(spark.read.parquet(args.model))
    return drop_toxic(spark.read.parquet(args.input), model, min_score=args.min_score)


@_register_command(
    "collapse-runs",
    min_words=_option_with_default(MIN_WORDS, "words in the shortest run"),
)
def _collapse_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collapse each run of repeating text to its first period."""
    return collapse_runs(spark.read.parquet(args.input), min_words=args.min_words)


@_register_command(
    "search",
    items=_required_option("table of item_id and text"),
    top=_option_with_default(20, "documents per item"),
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve the top documents for each item by lexical similarity."""
    docs = spark.read.parquet(args.input)
    items = spark.read.parquet(args.items)
    return rank_documents(docs, items, top=args.top)


@_register_command("train-language")
def _train_language(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a language identification model on documents with a lang label."""
    return count_contexts(spark.read.parquet(args.input))


@_register_command("language", model=_required_option("output of train-language"))
def _language(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's predicted language."""
    model = LanguageModel.from_counts(spark.read.parquet(args.model))
    return identify_language(spark.read.parquet(args.input), model)


@_register_command(
    "sanitise",
    max_share=_option_with_default(
        DisclosurePolicy.max_share, "share that a term may disclose"
    ),
)
def _sanitise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Redact PII from each document's text."""
    result_df = sanitise(
        spark.read.parquet(args.input), policy=DisclosurePolicy(args.max_share)
    )
    return result_df.withColumn("text", result_df["sanitised"]).drop(
        "sanitised", "spans"
    )


@_register_command(
    "mix",
    weights=_required_option("table of source and weight"),
    budget={"type": int, "help": "words in the mix; default: as many as the input has"},
    max_epochs=_option_with_default(3, "uses of one document"),
    seed=_option_with_default(0, "chooses the order"),
)
def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Interleave sources in proportion to their weights."""
    docs = spark.read.parquet(args.input)
    weights = spark.read.parquet(args.weights)
    mix = plan_mix(
        docs, weights, budget=args.budget, max_epochs=args.max_epochs, seed=args.seed
    )
    return mix.documents(numbered=True)


@_register_command(
    "tokenize", ranks={"help": "file of token ranks; default: from $TOKENIZER_DIR"}
)
def _tokenize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's packed token ids."""
    return tokenize(spark.read.parquet(args.input), load_vocabulary(args.ranks))


@_register_command("shard", shards=_required_option("number of shards", int))
def _shard(spark: SparkSession, args: Namespace) -> None:
    """Partition documents into shards."""
    write_shards(spark.read.parquet(args.input), args.output, args.shards)


@_register_command("reshard", shards=_required_option("new number of shards", int))
def _reshard(spark: SparkSession, args: Namespace) -> None:
    """Rebalance a corpus into equal-sized shards. The output still references the input files."""
    corpus = open_shards(spark, args.input)
    reshard(corpus, args.output, corpus.even_capacities(args.shards))
