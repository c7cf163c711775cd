"""End-to-end CLI tests in which each command reads the previous one's output. All texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tellsign.llm.cli import main
from tellsign.llm.sharding import open_shards
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows, write_rows


def test_pipeline_from_raw_documents_to_shards_with_saved_models(spark, tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                str(tmp_path / command),
                *options,
            ]
        )
        return str(tmp_path / command)

    clean_rows = [
        (n, f"{generate_text(n, 200)} mo{n}@example.org", "south", "a")
        for n in range(20)
    ]
    spam_rows = [(100 + n, "WIN!! " * (90 + n), "noise", "a") for n in range(20)]
    write_rows(
        tmp_path / "raw",
        DOCUMENTS_SCHEMA,
        [*clean_rows, *spam_rows, (200, *clean_rows[0][1:])],
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id, *_ in clean_rows + spam_rows]
    write_rows(tmp_path / "labels", "doc_id long, quality int", labels)
    write_rows(tmp_path / "weights", "source string, weight double", [("a", 1.0)])

    docs_path = str(tmp_path / "raw")
    quality_model_path = run_command(
        "train-quality", docs_path, "--labels", str(tmp_path / "labels")
    )
    language_model_path = run_command("train-language", docs_path)
    for command, *options in [
        ["quality", "--model", quality_model_path],
        ["language", "--model", language_model_path],
        *zip(["exact-dedup", "near-dedup", "sanitise", "fingerprint", "tokenize"]),
        ["mix", "--weights", str(tmp_path / "weights")],
        ["shard", "--shards", "1"],
        ["reshard", "--shards", "2"],
    ]:
        docs_path = run_command(command, docs_path, *options)

    shards_df = open_shards(spark, docs_path).rows()
    actual_df = shards_df.selectExpr(
        "doc_id", "lang_pred", "endswith(text, '[EMAIL]')", "n_tokens > 200"
    )
    assert_rows(actual_df, [(n, "south", True, True) for n in range(20)])
    with pytest.raises(AnalysisException, match="already exists"):
        run_command("fingerprint", str(tmp_path / "raw"))


def test_pipeline_filters_toxic_documents_collapses_repeats_and_searches(
    spark, tmp_path
):
    def run_command(command: str, input_name: str, *options: str) -> str:
        io_args = [
            "--input",
            str(tmp_path / input_name),
            "--output",
            str(tmp_path / command),
        ]
        main([command, *io_args, *options])
        return str(tmp_path / command)

    rows = [(1, "menu, you idiot"), (2, "menu " + "home | " * 9), (3, "something else")]
    write_rows(tmp_path / "raw", DOCUMENTS_SCHEMA, rows)
    write_rows(tmp_path / "labels", "doc_id long, toxic int", [(1, 1), (3, 0)])
    write_rows(tmp_path / "items", "item_id long, text string", [(7, "Menu")])
    model_path = run_command(
        "train-toxicity", "raw", "--labels", str(tmp_path / "labels")
    )
    run_command("toxicity", "raw", "--model", model_path)
    collapsed_df = spark.read.parquet(run_command("collapse-runs", "toxicity"))
    assert_rows(collapsed_df.select("doc_id", "text"), [(2, "menu home |"), rows[2]])
    results_df = spark.read.parquet(
        run_command("search", "collapse-runs", "--items", str(tmp_path / "items"))
    )
    assert_rows(results_df.drop("score"), [(7, 1, 2)])
