"""Call a language model from the executors.

A model is any picklable function from a prompt to a response, so no vendor client is built in.
"""

import json
import time
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from notelake.schemas import MODEL_CALLS, NUTRIENTS
from notelake.sources.folders import Folder

Model = Callable[[str], str]


def _with_retries(
    model: Model, max_attempts: int, backoff_seconds: float
) -> Callable[[str], dict]:
    """Wrap `model` to retry with exponential backoff if it raises or returns no JSON array."""

    def call_model(prompt: str) -> dict:
        error = None
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(backoff_seconds * 2 ** (attempt - 1))
            try:
                response = model(prompt)
                if isinstance(json.loads(response), list):
                    return {"resposta": response, "tentativas": attempt + 1}
                error = f"not a JSON array: {response}"
            except Exception as exc:
                error = repr(exc)
        return {"erro": error, "tentativas": max_attempts}

    return call_model


def ask(
    prompts: DataFrame,
    model: Model,
    cache_dir: Folder,
    max_attempts: int,
    backoff_seconds: float,
) -> DataFrame:
    """Call the model for each `prompt`, returning `resposta` or the last `erro` if all attempts fail.

    Calls cost money, so each response is immediately cached by `resposta_id` in the shared
    `cache_dir`. Retried tasks reuse cached responses, and later runs can recover them.
    """
    call_model = _with_retries(model, max_attempts, backoff_seconds)
    fs, cache_path = cache_dir.for_tasks()
    fs.create_dir(cache_path)
    schema = to_arrow_schema(MODEL_CALLS)

    def process_request(request: dict) -> dict:
        response_path = f"{cache_path}/{request['resposta_id']}.json"
        if fs.get_file_info(response_path).is_file:
            with fs.open_input_stream(response_path) as stream:
                return json.loads(stream.read())
        result = request | call_model(request["prompt"])
        if "resposta" in result:
            temp_path = f"{cache_path}/.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(json.dumps(result).encode())
            fs.move(temp_path, response_path)
        return result

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(process_request, batch.to_pylist())), schema
            )

    requests_df = prompts.select("resposta_id", "fonte", "alimentos", "prompt")
    return requests_df.mapInArrow(process_batches, MODEL_CALLS)


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the responses that `ask` cached under `path`."""
    return spark.read.schema(MODEL_CALLS).json(path, recursiveFileLookup=True)


def create_baseline_model() -> Model:
    """Create an offline model that takes a weighted average of the similar foods in the prompt.

    It is used for dry runs and as a baseline for evaluating real models. It expects the food list
    on the prompt's last line, and skips foods without usable context.
    """

    def estimate_nutrients(food: dict, neighbors: list[dict]) -> dict:
        total_weight = sum(neighbor["similaridade"] for neighbor in neighbors)
        weighted_sums = {
            name: sum(
                n["similaridade"] * n[name] / n["quantidade_referencia"]
                for n in neighbors
            )
            for name in NUTRIENTS
        }
        return {
            "id_alimento": food["id_alimento"],
            "categoria_alimento": neighbors[0]["categoria_alimento"],
            "imprecisao": "Alto",
            **{
                k: round(v * food["quantidade_referencia"] / total_weight)
                for k, v in weighted_sums.items()
            },
        }

    def predict(prompt: str) -> str:
        estimates = []
        for food in json.loads(prompt.rstrip("\n").rpartition("\n")[2]):
            neighbors = food.get("similares") or []
            valid_neighbors = [
                n
                for n in neighbors
                if None not in n.values() and n["quantidade_referencia"]
            ]
            if valid_neighbors and food["quantidade_referencia"]:
                estimates.append(estimate_nutrients(food, valid_neighbors))
        return json.dumps(estimates)

    return predict
