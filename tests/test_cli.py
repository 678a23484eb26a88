import pytest

from ringlift import cli
from ringlift.sources.releases import latest_release
from tests.support import tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_capacity_option_is_applied(spark, small_data, tmp_path):
    cli.main(["ranked_call_list", small_data, str(tmp_path), "--capacity", "0.5"])
    flags = (
        latest_release(spark, tmp_path)
        .read("call_list")
        .toPandas()
        .sort_values("call_order")
        .within_capacity
    )
    assert (
        list(flags) == [2 * rank < len(flags) for rank in range(len(flags))]
        and flags.any()
    )


def test_threshold_option_is_applied(spark, small_data, tmp_path):
    cli.main(["score_upload_files", small_data, str(tmp_path), "--threshold", "0.6"])
    scores = latest_release(spark, tmp_path).read("scores").toPandas()
    assert scores.combined_score.between(0.4, 0.59).any()
    assert ((scores.recommended == "yes") == (scores.combined_score >= 0.6)).all()


def test_files_option_reads_csv_files(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        "\n".join(tables.make_export_files()[1]).encode()
    )
    cli.main(
        [
            "load_contact_files",
            str(tmp_path),
            str(tmp_path / "out"),
            "--files",
            str(tmp_path / "*.csv"),
        ]
    )
    release = latest_release(spark, tmp_path / "out")
    assert sorted(row.y for row in release.read("contacts").collect()) == [
        "no",
        "yes\r",
    ]
    assert [
        (row.line_no, row.status) for row in release.read("quarantine").collect()
    ] == [(4, "bad_number")]


def test_loaded_release_is_usable_as_data_dir(spark, small_data, tmp_path, capsys):
    cli.main(["load_contact_files", small_data, str(tmp_path / "loaded")])
    release_dir = capsys.readouterr().out.strip()
    (tmp_path / "good.csv").write_text("age,job\n30,student\n")
    (tmp_path / "bad.csv").write_text("age,job\n17,student\n")
    cli.main(
        [
            "score_upload_files",
            release_dir,
            str(tmp_path / "scored"),
            "--files",
            str(tmp_path / "*.csv"),
        ]
    )
    release = latest_release(spark, tmp_path / "scored")
    assert sorted(row.status for row in release.read("verdicts").collect()) == [
        "accepted",
        "invalid",
    ]
    assert release.read("scores").where("combined_score BETWEEN 0 AND 1").count() == 1


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
