"""Tests for running the corpus jobs from the CLI."""

from demandlab import llm
from demandlab.cli import build_parser, discover_jobs, main
from demandlab.llm.tokens.records import read_index
from tests.llm.texts import documents
from tests.support import assert_same_rows

JOBS = discover_jobs([llm])


def test_job_parameters_are_exposed_as_cli_options():
    command = "near_duplicate_documents in --threshold 0.9 --shingle-words 3"
    args = build_parser(JOBS).parse_args(command.split())
    assert (args.threshold, args.shingle_words, args.n_sketches) == (0.9, 3, 24)


def test_command_writes_output_files_and_result_table(spark, tmp_path):
    documents(spark, ["two words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    output_dir = f"{tmp_path}/records"
    result_dir = f"{tmp_path}/listing"
    main(
        [
            "token_records",
            str(tmp_path),
            "--output",
            output_dir,
            "--result",
            result_dir,
        ],
        JOBS,
    )
    for df in (spark.read.parquet(result_dir), read_index(spark, output_dir)):
        assert_same_rows(df.select("doc_id", "n_tokens"), [(0, 3), (1, 1)])
