"""End-to-end tests for the CLI commands, from the outbox to validated marts."""

import pytest

from orderloom.cli import main
from orderloom.queries import all_queries
from tests.support import make_event, collect_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def shop(tmp_path):
    """Return a CLI runner for a temporary directory whose outbox has two orders, one with a null ``user_id``."""
    outbox = [make_event(), make_event(order_id="o2", user_id=None, amount=50)]
    write_tables(tmp_path, order_outbox=outbox)
    (tmp_path / "tests.json").write_text(
        '{"mart_daily_revenue": {"city": ["not_null", "unique"]}}'
    )
    return lambda command: main(command.replace("./", f"{tmp_path}/").split())


def test_pipeline_runs_end_to_end_from_outbox_to_monitor(shop, capsys):
    mart_args = "--raw ./raw --namespace from_cli --warehouse ./warehouse"
    assert shop("publish --events ./order_outbox.parquet --topic ./topic") == 0
    assert (
        shop(
            "ingest --topic ./topic --target ./raw --checkpoint ./job --clock 2024-04-01 --drain"
        )
        == 0
    )
    assert shop(f"refresh {mart_args}") == 0
    assert shop(f"check {mart_args}") == 1
    assert shop(f"check {mart_args} --tests ./tests.json") == 0
    assert shop("check-reports --raw ./raw") == 0
    assert shop(f"monitor {mart_args} --as-of 2024-04-01T00:03") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        line in output
        for line in ("|last_1m|0.00|", "|last_5m|2.00|", "|total_revenue|150.00|")
    )


def test_query_writes_result_to_output_path(spark, shop, tmp_path):
    assert shop("query create_raw_table --data ./ --output ./result") == 0
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "result")), "amount")
    ) == [(50,), (100,)]


def test_query_parses_parameters_as_declared_types(spark, shop, tmp_path):
    assert (
        shop(
            "query rolling_active_customers --data ./ --set first=2024-03-23 --output ./days"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 2
    assert (
        shop(
            "query lateness_tolerance_losses --data ./ --set minutes=2,3 --output ./losses"
        )
        == 0
    )
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "losses")), "tolerance_minutes")
    ) == [(2,), (3,)]
    with pytest.raises(SystemExit, match="takes k, not n"):
        shop("query top_cities --data ./ --set n=3")


def test_stream_job_exits_when_required_tables_are_not_specified(shop):
    with pytest.raises(SystemExit, match="--raw and --profiles"):
        shop("stream high-value-alerts --topic ./topic --checkpoint ./job --drain")


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
