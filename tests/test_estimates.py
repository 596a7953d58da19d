"""Tests for prompts, model calls and replies. All models are stubs and all replies are synthetic."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from notelake import schemas, tables
from notelake.operators import estimates, model_calls, prompts
from notelake.plans import nutrients
from notelake.queries import nutrients as entry_points
from notelake.sources.folders import Folder
from notelake.streaming.foods import stream_apply_estimates
from notelake.streaming.runner import read_landing
from tests.odd_tables import make_estimate
from tests.support import (
    assert_rows_equal,
    failing_write,
    make_df,
    rows_of,
    utc,
    write_inputs,
)

VALID_ESTIMATE_JSON = json.dumps(make_estimate(1))
DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000
EXPECTED_STATUSES = {
    f'[{VALID_ESTIMATE_JSON}, {VALID_ESTIMATE_JSON[:-1]}, "nota": 1, "nota": "]"}}]': [
        "aceita",
        "aceita",
    ],
    f'[{VALID_ESTIMATE_JSON}, {VALID_ESTIMATE_JSON[:-1]}, "a": {"9" * 9000}, "b": {DEEPLY_NESTED_JSON}}}]': [
        "aceita",
        "aceita",
    ],
    f"[{VALID_ESTIMATE_JSON}, {VALID_ESTIMATE_JSON.replace('140', '9' * 1200)}]": [
        "aceita",
        "elemento_invalido",
    ],
    f"[{VALID_ESTIMATE_JSON}, {DEEPLY_NESTED_JSON}, {VALID_ESTIMATE_JSON.replace('140', '1.0')}]": [
        "aceita",
        *["elemento_invalido"] * 2,
    ],
    f"[{VALID_ESTIMATE_JSON}, {DEEPLY_NESTED_JSON.replace('[]', '[,]')}]": [
        "resposta_invalida"
    ],
    f"[{VALID_ESTIMATE_JSON}, {DEEPLY_NESTED_JSON[:-1]}]": ["resposta_invalida"],
    json.dumps([make_estimate(1), *range(300)]): [
        "aceita",
        *["elemento_invalido"] * 300,
    ],
    f" \n[{VALID_ESTIMATE_JSON}]\n": ["aceita"],
    json.dumps([make_estimate(-(2**63), caloria=-400, nota={"a": None})]): ["aceita"],
    f"[null, {VALID_ESTIMATE_JSON}, {json.dumps(VALID_ESTIMATE_JSON)}]": [
        "elemento_invalido",
        "aceita",
        "elemento_invalido",
    ],
    f"[{VALID_ESTIMATE_JSON.replace('140', '14e1')}]": ["elemento_invalido"],
    f"[{VALID_ESTIMATE_JSON.replace('140', '140.0')}]": ["elemento_invalido"],
    f"[{VALID_ESTIMATE_JSON.replace('140', 'true')}]": ["elemento_invalido"],
    f"[{VALID_ESTIMATE_JSON.replace('caloria', 'Caloria')}]": ["elemento_invalido"],
    f"[[{VALID_ESTIMATE_JSON}]]": ["elemento_invalido"],
    "[]": [],
    f"[{VALID_ESTIMATE_JSON.replace('140', 'NaN')}]": ["resposta_invalida"],
    f"[{VALID_ESTIMATE_JSON},]": ["resposta_invalida"],
    f"[{VALID_ESTIMATE_JSON}] [{VALID_ESTIMATE_JSON}]": ["resposta_invalida"],
    f"[{VALID_ESTIMATE_JSON}], [{VALID_ESTIMATE_JSON}]": ["resposta_invalida"],
    f"[{VALID_ESTIMATE_JSON}]] fim": ["resposta_invalida"],
    str([make_estimate(1)]): ["resposta_invalida"],
    json.dumps(f"[{VALID_ESTIMATE_JSON}]"): ["resposta_invalida"],
    "null": ["resposta_invalida"],
}


def test_replies_are_strictly_validated_per_element(spark, lake):
    texts = list(EXPECTED_STATUSES)
    rows = [
        (reply_id, utc(2026, 1, 1), None, text) for reply_id, text in enumerate(texts)
    ]
    replies = make_df(spark, schemas.REPLIES, rows)
    actual = sorted(
        rows_of(estimates.load_estimates(replies), "resposta_id", "posicao", "situacao")
    )
    assert {
        t: [s for n, _, s in actual if texts[n] == t] for t in texts
    } == EXPECTED_STATUSES

    accepted_count = sum(
        statuses.count("aceita") for statuses in EXPECTED_STATUSES.values()
    )
    assert nutrients.store_estimates(lake, replies).count() == accepted_count
    quarantined = rows_of(
        lake.read(tables.REJECTED_ESTIMATES), "resposta_id", "resposta"
    )
    assert len(quarantined) == len(actual) - accepted_count
    invalid_replies = [
        (n, text)
        for n, text in enumerate(texts)
        if set(EXPECTED_STATUSES[text]) - {"aceita"}
    ]
    assert sorted(row for row in quarantined if row[1]) == invalid_replies


def test_batch_and_streaming_jobs_do_not_overwrite_newer_estimates(
    spark, lake, tmp_path
):
    def make_reply(reply_id, month, food_id, calories):
        row = (
            reply_id,
            utc(2026, month, 1),
            None,
            json.dumps([make_estimate(food_id, caloria=calories)]),
        )
        return make_df(spark, schemas.REPLIES, [row])

    no_reviews = schemas.create_empty_df(spark, schemas.REVIEWS)
    landing_dir = str(tmp_path / "landing")
    lake.table(tables.FOODS).replace(make_pending_foods(spark, 2))
    nutrients.fill_foods(lake, make_reply(1, 6, 0, 200), no_reviews)
    make_reply(2, 1, 0, 100).union(make_reply(3, 6, 1, 200)).write.parquet(landing_dir)
    stream_apply_estimates(
        lake, read_landing(spark, landing_dir, schemas.REPLIES)
    ).awaitTermination()
    assert rows_of(lake.read(tables.FOODS), "caloria") == [(200,), (200,)]
    nutrients.fill_foods(lake, make_reply(4, 1, 1, 100), no_reviews)
    assert rows_of(lake.read(tables.FOODS), "caloria") == [(200,), (200,)]


def make_pending_foods(spark, count):
    rows = [(n, f"doce {n:03}", "grama", 100, "PENDENTE") for n in range(count)]
    return make_df(spark, schemas.FOODS, rows)


def test_prompt_batches_are_full_and_independent_of_partitioning(spark):
    foods = prompts.filter_pending_foods(make_pending_foods(spark, 120))
    template = "🍚 [{x}] " + prompts.FOODS_PLACEHOLDER + " [fim]"
    requests = prompts.build_estimate_prompts(foods, template)
    assert_rows_equal(
        prompts.build_estimate_prompts(foods.repartition(5), template), requests
    )
    requested_foods = prompts.extract_requested_foods(requests, template)
    assert_rows_equal(requested_foods.drop("lote"), foods)
    assert_rows_equal(
        requested_foods.groupBy("lote").count(), [(0, 50), (1, 50), (2, 20)]
    )
    with pytest.raises(ValueError, match="slot"):
        prompts.build_estimate_prompts(foods, "no slot")


def make_recording_model(log_dir: Path, failures: dict[int, int]):
    """Return a stub model that logs one file per call and fails `failures[food_id]` times per food."""
    log_dir.mkdir(exist_ok=True)
    base_estimate = make_estimate(None)

    def model(prompt: str) -> str:
        (food,) = json.loads(prompt.splitlines()[-1])
        food_id = food["id_alimento"]
        (log_dir / f"{food_id}-{uuid4()}").touch()
        call_count = len(list(log_dir.glob(f"{food_id}-*")))
        if call_count > failures.get(food_id, 0):
            return json.dumps([base_estimate | {"id_alimento": food_id}])
        if call_count % 2:
            raise TimeoutError("planted")
        return "Desculpe."

    return model


def count_calls_by_food(log_dir: Path) -> list[int]:
    return [len(list(log_dir.glob(f"{food_id}-*"))) for food_id in range(4)]


def ask(lake, model, source="test"):
    options = {"batch_size": 1, "parallel_calls": 2, "backoff_seconds": 0}
    nutrients.request_estimates(
        lake, make_pending_foods(lake.spark, 4), model, source, **options
    )


def test_failed_calls_are_retried_and_rerun_requests_only_unanswered_foods(
    lake, tmp_path
):
    model = make_recording_model(tmp_path / "calls", failures={1: 2, 2: 4})
    ask(lake, model)
    assert count_calls_by_food(tmp_path / "calls") == [1, 3, 3, 1]
    assert rows_of(lake.read(tables.FAILED_PROMPTS), "erro") == [
        ("TimeoutError('planted')",)
    ]
    assert rows_of(lake.read(tables.UNESTIMATED_FOODS)) == [
        (2, "doce 002", "test", "sem_resposta")
    ]
    ask(lake, model)
    assert count_calls_by_food(tmp_path / "calls") == [1, 3, 5, 1]
    assert lake.read(tables.FAILED_PROMPTS).isEmpty()
    assert lake.read(tables.REPLIES).count() == 4


def test_foods_omitted_from_replies_are_retried_then_quarantined(spark, lake):
    base_estimate = make_estimate(None)

    def partial_reply_model(prompt: str) -> str:
        foods = json.loads(prompt.splitlines()[-1])
        return json.dumps(
            [
                base_estimate | {"id_alimento": food["id_alimento"]}
                for food in foods[::2]
            ]
        )

    nutrients.request_estimates(
        lake, make_pending_foods(spark, 16), partial_reply_model, "test", batch_size=4
    )
    replies = lake.read(tables.REPLIES)
    estimated_ids = rows_of(
        estimates.accepted(estimates.load_estimates(replies)), "id_alimento"
    )
    assert sorted(estimated_ids) == [(n,) for n in range(16) if n % 8 < 7]
    assert (
        sum(len(requested) for (requested,) in rows_of(replies, "alimentos"))
        == 16 + 8 + 4
    )
    quarantined = lake.read(tables.UNESTIMATED_FOODS).select("id_alimento", "motivo")
    assert_rows_equal(quarantined, [(7, "omitido"), (15, "omitido")])


def test_restart_recovers_replies_from_interrupted_run(lake, tmp_path):
    model = make_recording_model(tmp_path / "calls", failures={})
    with failing_write(tables.REPLIES):
        ask(lake, model)
    for _ in range(2):
        ask(lake, model)
    assert count_calls_by_food(tmp_path / "calls") == [1, 1, 1, 1]
    stored_replies = lake.read(tables.REPLIES).select("fonte", "resposta")
    assert_rows_equal(
        stored_replies, [("test", json.dumps([make_estimate(n)])) for n in range(4)]
    )


def test_pending_foods_are_requested_once_per_source(lake, tmp_path):
    model = make_recording_model(tmp_path / "calls", failures={})
    for source in ("first", "second", "first"):
        ask(lake, model, source)
    assert count_calls_by_food(tmp_path / "calls") == [2, 2, 2, 2]
    assert_rows_equal(
        lake.read(tables.REPLIES).groupBy("fonte").count(),
        [("first", 4), ("second", 4)],
    )


def test_recomputed_tasks_do_not_repeat_model_calls(spark, tmp_path):
    model = make_recording_model(tmp_path / "calls", failures={})
    rows = [(n, "test", [], json.dumps([{"id_alimento": n}])) for n in range(4)]
    reply_cache = Folder(spark, str(tmp_path / "receipts"))
    calls = model_calls.ask(
        make_df(spark, schemas.MODEL_CALLS, rows), model, reply_cache, 1, 0
    )
    expected = [(json.dumps([make_estimate(n)]),) for n in range(4)]
    assert rows_of(calls, "resposta") == rows_of(calls, "resposta") == expected
    assert count_calls_by_food(tmp_path / "calls") == [1, 1, 1, 1]


def test_offline_model_estimates_from_retrieved_context(spark, tmp_path):
    foods = [
        (1, "arroz doce", "grama", 50, "REVISADO", "doce", None, None, 2, 1, 15, 80),
        (2, "arroz doce caseiro", "grama", 100, "PENDENTE"),
        (3, "jaca", "grama", 100, "PENDENTE"),
    ]
    data_dir = write_inputs(tmp_path, d_alimento=foods)
    result = entry_points.estimate_nutrients_with_model(spark, data_dir)
    assert_rows_equal(
        result.select("nome_alimento", "categoria_alimento", "proteina", "caloria"),
        [("arroz doce caseiro", "doce", 4, 160), ("jaca", None, None, None)],
    )
