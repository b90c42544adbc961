"""Tests for the command-line interface."""

import pytest

from reelscore.cli import available_jobs, main


def test_list_describes_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert len(listing.splitlines()) == 2 * len(available_jobs())
    assert "train_test_split(share, seed, output)" in listing


def test_run_passes_options_and_saves_result(spark, odd_dir, store, capsys):
    main(["run", "most_rated_titles", "k=1", "--data", odd_dir, "--save", store.root])
    assert [row.title for row in store.read("most_rated_titles").collect()] == [
        "Hit (1997)"
    ]
    assert "Hit (1997)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "invalid choice"),
        (["mean_model", "k=1"], "no option k"),
        (["mean_model", "k"], "NAME=VALUE"),
        (["most_rated_titles", "k=many"], "many"),
    ],
)
def test_invalid_arguments_are_reported_before_job_runs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
