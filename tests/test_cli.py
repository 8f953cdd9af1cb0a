"""End-to-end CLI tests, from an empty store to the dashboard."""

import pytest

from reviewpulse.cli import main
from reviewpulse.schemas import FACTS
from reviewpulse.sources.object_archive import ObjectArchive
from tests import example
from tests.support import (
    make_fact,
    write_landing_file,
    make_message,
    make_review,
    rows,
    table,
)


def test_batch_commands(spark, store, landing_dir, tmp_path, capsys):
    def run(command: str, *arguments) -> None:
        main([command, "--store", store.folder.path, *map(str, arguments)], spark)

    example.land_first_batch(landing_dir)
    example.land_second_batch(landing_dir)
    (tmp_path / "words.tsv").write_text("bad\t-2.5\nok\t0.1\n")
    run("init")
    run("load-lexicon", tmp_path / "words.tsv")
    run("score", "--landing", landing_dir, "1.jsonl")
    run("run", "--landing", landing_dir, "2.jsonl")
    example.assert_complete(store)
    with pytest.raises(SystemExit, match="error: the fact table has rows"):
        run("rebuild")
    run("rebuild", "--force")
    run("withdraw", "never-landed.jsonl")
    for command in ("compact", "readmit", "rescore", "refresh"):
        run(command)
    example.assert_complete(store)

    run("dashboard")
    main(["files", "--landing", str(landing_dir)], spark)
    main(["preview", "--landing", str(landing_dir), "1.jsonl"], spark)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("0.11295", "Sentimiento", "2 files", "6 rows")
    )


def test_later_runs_score_with_learned_weights(spark, store, landing_dir):
    # Use made-up sentiment words so they cannot appear in an existing lexicon.
    word_ratings = [("zorbly", 5), ("grubbish", 1)]
    facts = [
        make_fact(str(n), review_text=word, rating=r)
        for n, (word, r) in enumerate(word_ratings * 30)
    ]
    store.table(FACTS).append(table(spark, "stored_reviews", facts))
    write_landing_file(
        landing_dir,
        "new.jsonl",
        [make_review(word, review_text=word) for word, _ in word_ratings],
    )
    for command in ("learn-lexicon", "adopt-lexicon"):
        main([command, "--store", store.folder.path], spark)
    main(
        [
            "score",
            "--store",
            store.folder.path,
            "--landing",
            str(landing_dir),
            "new.jsonl",
        ],
        spark,
    )
    scored = rows(
        store.facts.read().dropna(subset="batch_file"), "review_id", "sentiment_label"
    )
    assert scored == [("grubbish", "Negativo"), ("zorbly", "Positivo")]


@pytest.mark.parametrize("commands", [["flow"], ["ingest", "watch"], ["ingest --run"]])
def test_stream_commands(spark, store, tmp_path, commands):
    queue_path = str(tmp_path / "queue")
    messages = [make_message(n, body) for n, body in enumerate(example.FIRST_BATCH)]
    table(spark, "review_messages", messages).write.parquet(queue_path)
    for command in commands:
        source_args = [] if command == "watch" else ["--messages", queue_path]
        path_args = [
            "--landing",
            str(tmp_path / "new"),
            "--checkpoint",
            str(tmp_path / command),
        ]
        main(
            [
                *command.split(),
                "--store",
                store.folder.path,
                "--once",
                *source_args,
                *path_args,
            ],
            spark,
        )
    assert rows(store.products.read(), "product_id", "total_reviews") == [
        ("X1", 2),
        ("X2", 1),
    ]


def test_archive_command(spark, store, tmp_path):
    paths = {
        name: tmp_path / name
        for name in ("messages", "landing", "archive", "checkpoint")
    }
    messages = [
        make_message(1, make_review("r1")),
        make_message(2, make_review("r2", rating=6)),
    ]
    table(spark, "review_messages", messages).write.parquet(str(paths["messages"]))
    options = [f"--{name}={path}" for name, path in paths.items()]
    main(["archive", "--store", store.folder.path, "--once", *options], spark)
    archived_df = ObjectArchive(spark, str(paths["archive"])).read()
    assert rows(archived_df, "review_id", "sentiment_label") == [("r1", "Positivo")]


@pytest.mark.parametrize("command", ["score", "run", "replay"])
def test_scoring_commands_require_file_name(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--store", "unused", "--landing", "unused"])
    assert "required: FILE" in capsys.readouterr().err


def test_missing_file_exits_with_file_name_in_error(spark, store, landing_dir):
    with pytest.raises(SystemExit, match="error: .*absent.jsonl"):
        path_args = ["--store", store.folder.path, "--landing", str(landing_dir)]
        main(["score", *path_args, "absent.jsonl"], spark)
