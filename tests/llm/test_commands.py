"""CLI tests for the corpus operators, using synthetic rows."""

import pytest

from millwatch.cli import main
from millwatch.llm.__main__ import COMMANDS
from tests.comparing import submit_comparisons
from tests.llm.corpus import documents, make_prose

# Options and expected output row count for each command, given three documents of which two have identical text.
COMMAND_CASES = {
    "extract-text": ("--pages {rows}", 3),
    "clean": ("--docs {rows} --min-words 90", 1),
    "score-toxicity": ("--docs {rows} --labels {rows} --landmarks 8", 3),
    "drop-exact-copies": ("--docs {rows} --index {rows}-index", 2),
    "drop-near-copies": ("--docs {rows} --max-distance 1", 2),
    "mix": ("--docs {rows} --weights long=1 --other-weight 0 --block-words 10", 20),
    "shard": ("--docs {rows} --shards 2", 3),
    "encode-pieces": ("--docs {rows} --model piece_bpe_32k.model", 3),
    "store-tokens": (
        "--docs {rows} --tokenizer word_bpe_49k.json --end-id 2 --by-word",
        3,
    ),
    "format-chats": ("--turns {rows} --ranks byte_bpe_50k.tiktoken", 2),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")
    docs = documents(
        spark,
        [
            (0, make_prose(0), "short"),
            (1, make_prose(0), "short"),
            (2, make_prose(2, 100), "long"),
        ],
    )
    page_and_turn_columns = [
        "doc_id AS page_id",
        "'' AS url",
        "text AS html",
        "doc_id AS conv_id",
        "0 AS turn",
        "'user' AS role",
    ]
    docs.selectExpr("*", *page_and_turn_columns, "doc_id DIV 2 AS toxic").write.parquet(
        f"{base_dir}/rows"
    )

    def check_command(command: str) -> None:
        (options, expected_count), output = (
            COMMAND_CASES[command],
            f"{base_dir}/{command}",
        )
        main(
            [
                command,
                *options.format(rows=f"{base_dir}/rows").split(),
                "--output",
                output,
            ],
            COMMANDS,
        )
        output_df = (
            spark.read.orc(f"{output}/tokens")
            if command == "store-tokens"
            else spark.read.parquet(output)
        )
        assert output_df.count() == expected_count

    yield from submit_comparisons(request, check_command)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_expected_row_count(request, comparisons, command):
    comparisons[request.node.name].result()
