"""Test the CLI end to end: ingestion, paginated search, record lookup and plan execution."""

import json
from pathlib import Path

import pytest

from calltrail.cli import main
from calltrail.plans import all_plans
from calltrail.streaming.archive import CallArchive
from tests.support import at, change, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        output = capsys.readouterr()
        return output.out if status < 2 else output.err

    return run_command


def test_ingest_search_and_lookup_end_to_end(spark, run, tmp_path):
    changes = [
        change(seq, startTime=at(seq), usage=f"total_tokens={seq}") for seq in range(3)
    ]
    stream_source = (
        write_tables(tmp_path / "early", call_changes=changes[:2])
        + "/call_changes.parquet"
    )
    batch_source = (
        write_tables(tmp_path / "late", call_changes=changes[2:])
        + "/call_changes.parquet"
    )
    bucket = tmp_path / "bucket"
    run("stream", stream_source, bucket, tmp_path / "progress", "--catch-up")
    assert json.loads(run("ingest", batch_source, bucket)) == {
        "processed": 1,
        "errors": 0,
    }

    request = json.dumps(
        {"start_date": "2026-04-01", "end_date": "2026-04-20", "page_size": "2"}
    )
    first_page = json.loads(run("search", bucket, request))
    second_page = json.loads(
        run("search", bucket, request, "--token", first_page["next_token"])
    )
    assert [
        row["total_tokens"] for row in first_page["results"] + second_page["results"]
    ] == ["2", "1", "0"]
    assert (second_page["count"], second_page["next_token"]) == (1, None)

    assert json.loads(run("record", bucket, "call-1"))["record"]["total_tokens"] == 1
    assert json.loads(run("record", bucket, "nobody", status=1)) == {"record": None}
    count_sql = (
        "SELECT count(*) AS n FROM audit_logs WHERE year = '2026' AND month = '04'"
    )
    assert "|3  |" in run("sql", bucket, count_sql)
    explode_sql = "SELECT explode(sequence(1, 100)) FROM audit_logs"
    run("sql", bucket, explode_sql, "--output", tmp_path / "all")
    assert spark.read.parquet(f"{tmp_path}/all").count() == 300

    run("archive", bucket, tmp_path / "archive", tmp_path / "archived", "--catch-up")
    assert CallArchive(spark, f"{tmp_path}/archive").read().count() == 3


def test_every_plan_has_docstring_and_readme_entry():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, plan in all_plans().items():
        assert plan.__doc__ and f"`{name}`" in readme, name


def test_plan_runs_with_parameter_overrides(spark, run, tmp_path):
    assert "expire_store_items [now] [target]" in run("plans")
    items = [{"id": "a", "ttl": 60}, {"id": "b", "ttl": 61}]
    data_dir = write_tables(tmp_path / "data", call_store=items)
    options = ["--set", "now=1970-01-01 00:01", "--output", tmp_path / "out"]
    run("run", "expire_store_items", data_dir, *options)
    result_df = spark.read.parquet(f"{tmp_path}/out").select("id", "expired")
    assert dict(result_df.collect()) == {"a": True, "b": False}


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["search", "nowhere", "{}"], "missing_dates"),
        (["run", "nothing", "nowhere"], "no plan is called"),
        (
            ["run", "top_devices", "nowhere", "--set", "colour=red"],
            "no parameter 'colour'",
        ),
        (
            ["run", "top_devices", "nowhere", "--set", "places=many"],
            "places: invalid literal",
        ),
    ],
)
def test_invalid_arguments_are_reported_before_reading_data(run, arguments, complaint):
    assert complaint in run(*arguments, status=2)
