"""End-to-end tests for the pipeline cycle and the CLI."""

import os

import pyarrow.parquet as pq
import pytest

from notelake import cli, schemas, tables
from notelake.plans import cycle, refresh, warehouse
from notelake.queries.sql import load_statement
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    failing_write,
    make_df,
    rows_of,
    utc,
    write_inputs,
)
from tests.test_notes import NOTE


def test_cycle_resumes_after_failure_and_is_idempotent(spark, lake, small_data):
    inputs = Inputs(spark, small_data)
    with failing_write(tables.ESTIMATES):
        cycle.run_cycle(lake, inputs)
    assert cycle.run_cycle(lake, inputs) == ["fill_foods", "publish"]
    assert_matches_sql(
        lake.read(tables.HEALTH_FACT),
        small_data,
        load_statement("notes_to_health_fact"),
    )

    first_run_dfs = {
        spec: lake.read(spec) for spec in (*tables.BRONZE, *warehouse.MODELS)
    }
    assert cycle.run_cycle(lake, inputs)[0] == "extract"
    for spec, expected_df in first_run_dfs.items():
        assert_rows_equal(lake.read(spec), expected_df)


def test_refresh_retried_after_failure_matches_full_cycle(spark, lake, tmp_path):
    def make_note(owner, name, saved_day, text):
        return (
            owner,
            f"{name}.md",
            utc(2026, 7, saved_day),
            utc(2026, 7, saved_day),
            text,
        )

    initial_notes = [
        make_note(1, "2026-07-01", 1, "Peso: 80\nSono: 7"),
        make_note(1, "2026-07-02", 2, NOTE),
        make_note(1, "20260702", 2, "## Nutrição\n- [x] 50g de arroz"),
        make_note(1, "2026-07-03", 3, "Satisfação: 3"),
        make_note(1, "ontem", 3, NOTE),
        make_note(2, "2026-07-02", 2, NOTE),
    ]
    # The first update is deliberately malformed: it has prose inside a checklist.
    updates = [
        make_note(1, "2026-07-01", 9, "## Tarefas\nprosa"),
        make_note(1, "2026-07-02", 9, "Peso: 82\n## Nutrição\n- [x] 2 arroz + 1 jaca"),
        make_note(1, "2026-07-04", 9, "Peso: 84\nHumor: bom\n## Tarefas\n- [ ] a: b"),
        make_note(1, "ontem", 9, "Peso: 1\n## Nutrição\n- [x] ovo"),
        make_note(2, "2026-07-02", 1, "Peso: 1"),
    ]
    foods = [(1, "arroz", "grama", 100, "REVISADO", None, None, None, 3, 0, 28, 130)]
    inputs = Inputs(
        spark, write_inputs(tmp_path / "earlier", notas=initial_notes, d_alimento=foods)
    )
    cycle.run_cycle(lake, inputs)
    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"), catalog_prefix=None)
    rebuilt_lake.replace_all(
        {spec: lake.read(spec) for spec in cycle.INCREMENTAL_MODELS}
    )
    cycle.run_cycle(
        rebuilt_lake,
        Inputs(spark, write_inputs(tmp_path / "all", notas=initial_notes + updates)),
    )

    with failing_write(tables.ITEMS, once_published=True):
        refresh.refresh_changed_days(
            lake, make_df(spark, schemas.NOTES, updates), inputs
        )
    options = ["--lake", lake.root, "--catalog-prefix", "fresh_", "--inputs"]
    assert (
        cli.main(["refresh", *options, write_inputs(tmp_path / "later", notas=updates)])
        == 0
    )
    for spec in filter(
        lambda spec: rebuilt_lake.table(spec).exists(), tables.KEYED_TABLES
    ):
        assert_rows_equal(lake.read(spec), rebuilt_lake.read(spec))
    assert_rows_equal(
        *(
            source.read(tables.FOOD_DLQ).drop("created_at")
            for source in (lake, rebuilt_lake)
        )
    )
    assert_rows_equal(
        spark.table("fresh_gold.f_saude"), rebuilt_lake.read(tables.HEALTH_FACT)
    )
    assert lake.read(tables.STALE_DAYS).isEmpty()


def test_cli_computes_calorie_balance_from_single_owner_folder(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "2026-07-02.md").write_text(NOTE, encoding="utf-8")
    options = ["--lake", str(tmp_path / "lake"), "--catalog-prefix", "cli_"]

    assert (
        cli.main(
            ["cycle", *options, "--notes", str(tmp_path / "notes"), "--owner", "1"]
        )
        == 0
    )
    balance_columns = ["caloria_basal", "caloria_consumida", "horas_academia"]
    assert rows_of(spark.table("cli_gold.f_saude"), *balance_columns) == [
        (2178.0, 0.0, 1.5)
    ]
    assert cli.main(["check", *options]) == 0

    rice = spark.table("cli_gold.d_alimento").filter("nome_alimento = 'arroz'").first()
    review = (1, rice.id_alimento, utc(2026, 7, 3), "cereal", "Baixo", 3, 0, 28, 130)
    input_dir = write_inputs(tmp_path / "inputs", revisoes_alimento=[review])
    fill_commands = [
        ["estimate", "--offline"],
        ["fill"],
        ["fill", "--inputs", input_dir],
    ]
    for command in [
        *fill_commands,
        ["restate"],
        ["replay"],
        ["dashboard"],
        ["register"],
    ]:
        assert cli.main([*command, *options]) == 0
    assert rows_of(spark.table("cli_gold.f_saude"), *balance_columns) == [
        (2178.0, 260.0, 1.5)
    ]

    input_dir = write_inputs(tmp_path / "inputs", perfis=[(1, 2003, 170, None)])
    assert (
        cli.main(["enrich", *options, "--only", "health", "--inputs", input_dir]) == 0
    )
    assert cli.main(["build", *options, "--select", "gold.f_saude"]) == 0
    report_dir = str(tmp_path / "report")
    assert (
        cli.main(
            ["query", "calorie_targets", "--inputs", options[1], "--output", report_dir]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(report_dir)) == [
        (1, 20260702, 2103.0, 260.0, 1803.0, 2403.0)
    ]


def test_cli_requires_output_location():
    with pytest.raises(SystemExit):
        cli.main(["ingest", "--inputs", "anywhere"])


def test_estimate_does_not_default_to_offline_mode():
    with pytest.raises(SystemExit):
        cli.main(["estimate", "--lake", "anywhere"])


def test_missing_input_is_reported_without_traceback(spark, tmp_path, caplog):
    options = ["--lake", str(tmp_path / "lake"), "--catalog-prefix", "missing_"]
    assert cli.main(["ingest", *options]) == 2
    assert "holds no table notas" in caplog.text


def test_stream_continues_from_batch_runs_and_ignores_file_age(spark, lake, tmp_path):
    def make_note_version(name, day, weight):
        return (1, name, utc(2026, 7, day), utc(2026, 7, day), f"Peso: {weight}")

    options = ["--lake", lake.root, "--catalog-prefix", "mixed_"]
    first_batch_dir = write_inputs(
        tmp_path / "first", notas=[make_note_version("a.md", 1, 80)]
    )
    second_batch_dir = write_inputs(
        tmp_path / "second", notas=[make_note_version("b.md", 5, 70)]
    )
    assert cli.main(["ingest", *options, "--inputs", first_batch_dir]) == 0
    assert (
        cli.main(["ingest", *options, "--inputs", second_batch_dir, "--changed"]) == 0
    )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    versions_by_mtime_year = {
        2026: [make_note_version("a.md", 2, 81), make_note_version("b.md", 4, 7)],
        2020: [make_note_version("c.md", 1, 60)],
    }
    for year, versions in versions_by_mtime_year.items():
        path = landing_dir / f"{year}.parquet"
        pq.write_table(make_arrow_table(schemas.NOTES, versions), path)
        os.utime(path, (0, utc(year, 1, 1).timestamp()))
        assert (
            cli.main(
                ["stream", "ingest_notes", *options, "--landing", str(landing_dir)]
            )
            == 0
        )
    labels_df = spark.table("mixed_bronze.raw_notas_atributos").select(
        "nome_arquivo", "valor"
    )
    assert_rows_equal(labels_df, [("a.md", "81"), ("b.md", "70"), ("c.md", "60")])
    assert cli.main(["compact", *options]) == 0
    assert lake.table(tables.LABELS).location()
    assert_rows_equal(
        lake.read(tables.LABELS).select("nome_arquivo", "valor"), labels_df
    )
