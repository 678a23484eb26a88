import runpy
import sys

from ringlift import cli
from ringlift.sources.releases import latest_release


def test_runs_query_with_option(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["ringlift.llm", "token_counts", small_data, str(tmp_path), "--limit", "500"],
    )
    runpy.run_module("ringlift.llm", run_name="__main__")
    counts = latest_release(spark, tmp_path).read("token_counts").toPandas()
    assert len(counts) == 200 and (counts.over_limit == (counts.n_tokens > 500)).all()
