"""End-to-end CLI test from raw files to predictions, using synthetic logs and uploads."""

from tests.support import collect_column, build_upload_csv
from tinetrack.cli import main


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    for name in ("raw", "landing"):
        (tmp_path / name).mkdir()
    load_states = ([0] * 10 + [1] * 5) * 8
    lines = [
        f"a;{3 * load};{load};1;{n};48;11;1"
        for n, load in enumerate(load_states, start=1)
    ]
    (tmp_path / "raw" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "fleet.csv").write_text("file_name,category\na.csv,Forklifts\n")
    for name, height in (("high", 3), ("low", 0)):
        row = f"{name},{height},False,True,2026-01-05T12:00:00,48,11,1"
        (tmp_path / "landing" / f"{name}.csv").write_text(build_upload_csv(row))

    def run_cli(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    assert "Forklifts" in run_cli("consolidate @raw @clean --manifest @fleet.csv")
    assert "100.0" in run_cli("clean @raw @strict")
    options = "--trees 3 --max-depth 2 --experiment trial"
    assert "macro avg" in run_cli(f"train @clean/forklifts_combined @models {options}")
    assert collect_column(
        spark.read.parquet(f"{tmp_path}/models/history"), "experiment"
    ) == ["trial"]
    assert "accepted" in run_cli("ingest @landing @store @reports")
    assert "accepted" in run_cli("watch @landing @store @watched")
    run_cli("score @models @store @scores")
    predictions = spark.read.parquet(f"{tmp_path}/scores/predictions")
    assert collect_column(predictions, "prediction", "ffid") == [1, 0]

    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    ingest_command = (
        "ingest-database @landing jdbc:derby:memory:cli @answers --option create=true"
    )
    first_output = run_cli(ingest_command)
    assert "accepted" in first_output and run_cli(ingest_command) != first_output
    run_cli("clear-database jdbc:derby:memory:cli")
    assert run_cli(ingest_command) == first_output
