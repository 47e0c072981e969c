"""CLI tests for the corpus jobs."""

from creditloom import cli
from creditloom.llm.__main__ import JOBS
from creditloom.sources.storage import read_table


def test_saves_formatted_conversations_to_table(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    assert (
        cli.main(
            [
                "formatted_conversations",
                small_dir,
                "--save",
                str(tmp_path),
                "--show",
                "0",
            ],
            JOBS,
        )
        == 0
    )
    chats = read_table(spark, str(tmp_path)).collect()
    assert chats and all(
        chat.formatted.count("### assistant:") == len(chat.loss_spans) for chat in chats
    )
