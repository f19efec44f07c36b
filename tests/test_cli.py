"""End-to-end CLI tests, from CSV ingestion to dashboards."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support.made_up import RECORD_FACTORIES, csv_text
from tillhouse import cli
from tillhouse.entities import ENTITIES


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def write_batch(inbox, stamp, record_ids):
    for entity in ENTITIES:
        path = inbox / entity.name / f"{entity.name}_{stamp}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            csv_text(
                [RECORD_FACTORIES[entity](n) for n in record_ids], entity.fields
            ).encode()
        )


def test_pipeline_runs_from_csv_to_dashboards(command, tmp_path):
    inbox = tmp_path / "inbox"
    root = tmp_path / "root"
    write_batch(inbox, "20251118_060000", [1, 2])
    write_batch(inbox, "20251118_120000", [3, 3])

    assert command("gate", inbox, root) == cli.EXIT_HALTED
    assert command("gate", inbox, root, "--no-profiles") == 0, "nothing new has arrived"
    assert command("load", root) == 0
    assert command("publish", root, "--as-of", "2025-06-30") == 0
    assert (
        command("dashboards", root, "--grain", "year", "--save", tmp_path / "cards")
        == 0
    )

    card_rows = pq.read_table(tmp_path / "cards").to_pylist()
    cards = {
        card_row["card"]: json.loads(card_row["row"])
        for card_row in card_rows
        if card_row["position"] == 1
    }
    assert cards["total_revenue"] == {"total_revenue": 54}
    assert cards["kpi_snapshot"]["revenue_mtd"] == 54
    assert cards["load_health"]["status"] == "success"
    assert cards["recent_dq_trends"]["batches_halted"] == 1

    query = "SELECT day_name FROM fact_sales JOIN dim_date USING (date_key) WHERE is_valid_uuid(sale_id)"
    assert command("sql", root, query, "--save", tmp_path / "days") == 0
    assert pq.read_table(tmp_path / "days").to_pydict() == {
        "day_name": ["Sunday", "Sunday"]
    }


def test_reports_run_by_name(command, sample, capsys):
    assert command("names") == 0
    assert "payment_mix" in capsys.readouterr().out
    assert command("run", "payment_mix", sample, "--payment-methods", "PayPal") == 0
    stdout = capsys.readouterr().out
    assert "PayPal" in stdout and "Cash" not in stdout
    assert (
        command("run", "monthly_inventory_value", sample, "--set", "first=2025-10-02")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "2025-11-01" in stdout and "2025-10-01" not in stdout
    with pytest.raises(SystemExit, match="takes no filters"):
        command("run", "monthly_trends", sample, "--states", "QA")
