"""Test the CLI commands on synthetic responses, in the order an operator would run them."""

import pytest

from barflow import cli, schemas
from barflow.sources.folders import Folder
from barflow.sources.landing import Landing
from tests.builders import (
    make_body,
    day,
    make_fields,
    make_df,
    make_response,
    collect_sorted,
)
from tests.settings import list_scratch_folders


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        cli.main(command.format(tmp=tmp_path).split())
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_from_landing_zone_to_dashboard(spark, tmp_path, run):
    landing = Landing(Folder(spark, tmp_path / "landing"))
    path_args = "--landing {tmp}/landing --warehouse {tmp}/w"
    first_batch = [
        make_response(
            1, "A", make_body((day(1), make_fields("10")), (day(2), make_fields("12")))
        ),
        make_response(2, "B", "", 503),
    ]
    landing.write(make_df(spark, first_batch, schemas.RESPONSES), "first")

    run("reset --warehouse {tmp}/w --buckets 2")
    with pytest.raises(SystemExit, match="analysis table is empty"):
        run("dashboard --warehouse {tmp}/w")
    assert "|TOTAL|2|NULL|\n|B|0|failed|\n|A|2|success|" in run(f"load {path_args}")
    assert "analysistablerebuilt" in run("analyse --warehouse {tmp}/w")
    assert "|B|failed|1|503|" in run("health --landing {tmp}/landing --symbols A B")

    landing.write(
        make_df(
            spark,
            [make_response(3, "A", make_body((day(3), make_fields("9"))))],
            schemas.RESPONSES,
        ),
        "second",
    )
    run(f"follow {path_args} --checkpoint {{tmp}}/progress")
    assert f"{schemas.PRICE_TABLE}/v00000001-b2" in run("compact --warehouse {tmp}/w")
    run(
        "dashboard --warehouse {tmp}/w --symbol A --dates 2024-01-02 2024-01-09 --output {tmp}/page"
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "page" / "returns")), "daily_return"
    ) == [(-25,), (20,)]
    assert "|A|3|2024-01-01|2024-01-03|9.0000|" in run(f"rebuild {path_args}")


def test_ingest_requires_api_key_and_reports_unreachable_service(run, monkeypatch):
    command = "ingest --symbols A --url unknown://nowhere --landing {tmp}/landing --warehouse {tmp}/w --connections 1"
    monkeypatch.delenv("BARFLOW_API_KEY", raising=False)
    with pytest.raises(SystemExit):
        run(command)
    # Dummy API key for this test.
    monkeypatch.setenv("BARFLOW_API_KEY", "made-up")
    assert "|A|0|failed|" in run(command)


def test_command_writes_output_and_cleans_up_scratch_folders(
    spark, tmp_path, run, data_root
):
    folders_before = list_scratch_folders(spark)
    run(f"query market_summary {data_root / 'sf0.001'} --output {{tmp}}/out")
    assert spark.read.parquet(f"{tmp_path}/out/*").count() > 0
    assert list_scratch_folders(spark) == folders_before


def test_backfill_and_query(run, data_root):
    data_dir = data_root / "sf0.001"
    assert "|0|" not in run(
        f"backfill --warehouse {{tmp}}/w --prices {data_dir}/{schemas.PRICE_TABLE}.parquet"
    )
    assert "|0|" in run(
        f"backfill --warehouse {{tmp}}/w --prices {data_dir}/{schemas.PRICE_TABLE}.parquet"
    )
    assert "|0|" not in run(
        f"backfill --warehouse {{tmp}}/w --archive {data_dir}/raw_bars.parquet --rejects {{tmp}}/r"
    )
    assert "|first_date|last_date|row_count|is_empty|" in run(
        f"query coverage {data_dir}"
    )
