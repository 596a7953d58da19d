"""Interrupt each stream in its second micro-batch, restart it, and compare its output with the batch SQL."""

import pyarrow.parquet as pq
import pytest

from notelake import schemas, tables
from notelake.cli import STREAMS
from notelake.operators.foods import build_food_dimension, count_units
from notelake.plans.ingest import note_accounts
from notelake.queries.sql import load_statement
from notelake.scratch import get_scratch_root
from notelake.sources.folders import Folder
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.streaming.runner import read_landing, replay_as_stream, start_stream
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    failing_write,
    rows_of,
    settings,
    write_inputs,
)

TABLES = make_edge_case_tables()


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(tmp_path / "inputs", **TABLES)


@pytest.fixture
def run_with_a_stop(spark, lake, tmp_path, data_dir):
    def run_with_restart(stream_name, source_table, failing_spec):
        job, schema, static_tables = STREAMS[stream_name]
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_index in range(3):
            batch = make_arrow_table(schema, TABLES[source_table][batch_index::3])
            pq.write_table(batch, landing_dir / f"{batch_index}.parquet")

        def start_query():
            stream_df = read_landing(spark, str(landing_dir), schema, files_per_batch=1)
            reopened_lake = Lake(spark, lake.root, catalog_prefix=None)
            return job(
                reopened_lake,
                stream_df,
                *map(Inputs(spark, data_dir).read, static_tables),
            )

        with failing_write(failing_spec, after=1, once_published=True):
            start_query().awaitTermination()
        resumed_query = start_query()
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run_with_restart


def test_ingest_notes(lake, data_dir, run_with_a_stop):
    run_with_a_stop("ingest_notes", "notas", tables.LABELS)
    assert_matches_sql(note_accounts(lake), data_dir, load_statement("note_accounts"))
    assert_matches_sql(
        lake.read(tables.TASKS), data_dir, load_statement("extract_tasks")
    )
    assert_matches_sql(
        lake.read(tables.REJECTED_NOTES), data_dir, load_statement("quarantine_notes")
    )


def test_late_notes(lake, data_dir, run_with_a_stop):
    run_with_a_stop("late_notes", "notas", tables.LATE_ARRIVALS)
    assert_matches_sql(
        lake.read(tables.LATE_ARRIVALS), data_dir, load_statement("late_notes")
    )


def test_daily_intake(lake, data_dir, run_with_a_stop):
    run_with_a_stop("daily_intake", "notas_nutricao", tables.DAILY_INTAKE)
    totals_df = lake.read(tables.DAILY_INTAKE).drop("ultimo_lote")
    assert_matches_sql(totals_df, data_dir, load_statement("daily_intake"))


def test_health_days(lake, data_dir, run_with_a_stop):
    run_with_a_stop("health_days", "notas_atributos", tables.LIVE_HEALTH_DAYS)
    health_days_df = lake.read(tables.LIVE_HEALTH_DAYS).select(
        *schemas.HEALTH_DAYS.names
    )
    assert_matches_sql(health_days_df, data_dir, load_statement("enrich_health"))
    undated_sql = f"SELECT DISTINCT * FROM notas_atributos WHERE ({load_statement('real_date')}) IS NULL"
    assert_matches_sql(lake.read(tables.UNDATED_LABELS), data_dir, undated_sql)


def test_unit_conflicts(lake, data_dir, run_with_a_stop):
    run_with_a_stop("unit_conflicts", "notas_nutricao_enriquecida", tables.UNIT_COUNTS)
    assert_matches_sql(
        lake.read(tables.UNIT_CONFLICTS), data_dir, load_statement("unit_conflicts")
    )


def test_apply_estimates(spark, lake, data_dir, run_with_a_stop):
    lake.table(tables.FOODS).replace(
        Inputs(spark, data_dir).read("d_alimento").distinct()
    )
    run_with_a_stop("apply_estimates", "respostas_estimativa", tables.CURRENT_ESTIMATES)
    assert_matches_sql(
        lake.read(tables.FOODS), data_dir, load_statement("estimated_foods")
    )
    rejected_sql = f"""SELECT resposta_id, posicao, situacao FROM ({load_statement("load_estimates")})
                   WHERE situacao <> 'aceita'"""
    assert_matches_sql(
        lake.read(tables.REJECTED_ESTIMATES).drop("resposta"), data_dir, rejected_sql
    )


def test_new_foods(spark, lake, data_dir, run_with_a_stop):
    inputs = Inputs(spark, data_dir)
    before_df = lake.materialize(tables.FOODS, inputs.read("d_alimento"))
    run_with_a_stop("new_foods", "notas_nutricao_enriquecida", tables.FOODS)

    after_df = lake.read(tables.FOODS)
    counts_df = count_units(inputs.read(tables.ITEMS.name))
    assert before_df.exceptAll(after_df).isEmpty()
    inserted_rows = rows_of(
        after_df.exceptAll(before_df),
        "id_alimento",
        "nome_alimento",
        "unidade_de_medida",
    )
    existing_names = {name for (name,) in rows_of(before_df, "nome_alimento")}
    expected = [
        row[:2]
        for row in rows_of(build_food_dimension(counts_df))
        if row[1] not in existing_names
    ]
    assert sorted(row[:2] for row in inserted_rows) == sorted(expected)
    assert {row[1:] for row in inserted_rows} <= set(
        rows_of(counts_df, "alimento", "unidade")
    )


@pytest.mark.parametrize("layout", ["one file", "many files", "stored by month"])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, lake, tmp_path, data_dir, layout
):
    table_name, batches = tables.TASKS.name, []
    tasks_df = Inputs(spark, data_dir).read(table_name)
    tasks_df.repartition(8).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    lake.table(tables.TASKS).replace(tasks_df)
    dir_by_layout = {
        "one file": data_dir,
        "many files": str(tmp_path),
        "stored by month": lake.root,
    }

    stream_df = replay_as_stream(Inputs(spark, dir_by_layout[layout]), table_name)
    query = start_stream(
        lake,
        "all",
        stream_df,
        lambda batch_df, _: batches.append(rows_of(batch_df)),
        None,
    )
    query.awaitTermination()
    assert len(batches) >= 3
    assert_rows_equal([row for batch in batches for row in batch], tasks_df)


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("ingest_notes", "notas"),
        ("daily_intake", "notas_nutricao"),
        ("health_days", "notas_atributos"),
        ("unit_conflicts", "notas_nutricao_enriquecida"),
        ("apply_estimates", "respostas_estimativa"),
    ],
)
def test_small_batch_has_bounded_write_amplification_and_cleans_up_scratch(
    spark, lake, tmp_path, medium_data, name, source
):
    (job, schema, static_tables), inputs = STREAMS[name], Inputs(spark, medium_data)
    if name == "apply_estimates":
        lake.table(tables.FOODS).replace(inputs.read("d_alimento"))
    source_data = pq.read_table(f"{medium_data}/{source}.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    scratch_dir = Folder(spark, get_scratch_root(spark))
    rows_written = []
    scratch_before = scratch_dir.names()
    for is_small in (False, True):
        batch = source_data.filter(
            [(i % 100 == 0) == is_small for i in range(len(source_data))]
        )
        pq.write_table(batch, landing_dir / f"{is_small}.parquet")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            stream_df = read_landing(spark, str(landing_dir), schema)
            job(lake, stream_df, *map(inputs.read, static_tables)).awaitTermination()
        files = (tmp_path / "lake").rglob("*.parquet")
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in files))
    # The per-food counts table is so small that even 1% of the items updates many of its rows.
    row_limit = 2 * len(batch) if name == "unit_conflicts" else 0.1 * rows_written[0]
    assert 0 < rows_written[1] - rows_written[0] < row_limit
    assert scratch_dir.names() == scratch_before
