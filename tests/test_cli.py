"""End-to-end CLI tests, from an empty directory to a SQL query. No network access is used."""

from macroloom import cli
from macroloom.schemas import CATALOG_LINES
from macroloom.sources.transports import Reply
from tests.support.rows import metadata, values


def test_init_fetch_load_and_query(spark, tmp_path, capsys, monkeypatch):
    response_bodies = {
        ("FXUSDCAD", "metadata"): metadata(1, "VALET", "FXUSDCAD")["body"],
        ("FXUSDCAD", "observations"): values(
            2, "VALET", "FXUSDCAD", [("2025-6-30", 1.25)]
        )["body"],
    }

    class StubTransport:
        is_live = False

        def send(self, request, attempt, row):
            body = response_bodies.get((request.code, request.endpoint))
            return Reply(200 if body else 404, body)

    def run_cli(*args):
        common_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--as-of",
            "2025-06-30",
        ]
        return cli.main([*common_args, *args])

    monkeypatch.setattr(cli, "HttpTransport", lambda api_keys: StubTransport())
    landing_dir = str(tmp_path / "landing")
    assert run_cli("init") == 0
    assert (
        run_cli(
            "fetch", "--landing", landing_dir, "--source", "VALET", "--code", "FXUSDCAD"
        )
        == 0
    )
    assert (
        run_cli(
            "fetch", "--landing", landing_dir, "--source", "FRED", "--code", "UNKNOWN"
        )
        == 0
    )
    assert run_cli("daily-update", "--landing", landing_dir) == 1
    assert "FRESH" in capsys.readouterr().out
    assert run_cli("sql", "SELECT usd_per_fx FROM fx_rates_normalized") == 0
    assert "0.8" in capsys.readouterr().out
    assert run_cli("load-new-runs", "--landing", landing_dir) == 0
    assert run_cli("assign-types") == 0
    assert "|assigned|FX " in capsys.readouterr().out
    (tmp_path / "assets.csv").write_text(
        ",".join(list(CATALOG_LINES.columns)[1:]) + "\n"
    )
    assert run_cli("reconcile-catalog", "--catalog", str(tmp_path / "assets.csv")) == 0
    assert "uncatalogued" in capsys.readouterr().out
    assert run_cli("set-type", "--source", "VALET", "--type", "FX", "FXUSDCAD") == 0
    assert "|FX " in capsys.readouterr().out
    assert run_cli("search", "title") == 0
    assert "FXUSDCAD" in capsys.readouterr().out
    assert (
        run_cli("load-boundaries", "--folder", landing_dir, "--layer", "ca_divisions")
        == 1
    )


def test_back_up_and_restore(spark, warehouse, tmp_path):
    def run_cli(*args):
        return cli.main(["--warehouse", warehouse.root, *args])

    warehouse.save("numbers", spark.range(3))
    assert run_cli("back-up", "--folder", str(tmp_path / "backups")) == 0
    (backup_path,) = map(str, (tmp_path / "backups").iterdir())
    warehouse.save("numbers", spark.range(5))
    assert [
        run_cli("restore", backup_path),
        run_cli("restore", backup_path, "--yes"),
    ] == [1, 0]
    assert spark.read.parquet(f"{warehouse.root}/numbers").count() == 3
