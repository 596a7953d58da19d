"""Prompts that ask a language model for the nutrients of pending foods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from notelake import schemas
from notelake.operators.foods import IDENTITY_COLUMNS, PENDING
from notelake.operators.ranking import with_position

FOODS_PLACEHOLDER = "{alimentos}"
BATCH_SIZE = 50

DEFAULT_TEMPLATE = f"""\
A lista ao final vem de diários alimentares brasileiros. Precisamos dos nutrientes que cada item \
tem em `quantidade_referencia` de sua `unidade_de_medida`. Exercícios têm calorias negativas. \
Quando houver `similares`, são itens parecidos de valores já conhecidos; use-os como apoio.

Sua resposta será lida por um programa: escreva somente um array JSON, sem cercas de código nem \
texto em volta, com um objeto por item e estes campos:
  id_alimento: o mesmo inteiro que veio na lista
  categoria_alimento: texto
  imprecisao: "Baixo", "Medio" ou "Alto", conforme a sua dúvida
  proteina, gordura, carboidrato: gramas, em número inteiro
  caloria: kcal, em número inteiro

{FOODS_PLACEHOLDER}
"""


def _split_template(template: str) -> tuple[str, str]:
    if template.count(FOODS_PLACEHOLDER) != 1:
        raise ValueError(
            f"a prompt template needs the slot {FOODS_PLACEHOLDER} exactly once"
        )
    prefix, suffix = template.split(FOODS_PLACEHOLDER)
    return prefix, suffix


def filter_pending_foods(foods: DataFrame) -> DataFrame:
    """Return the distinct pending foods. An id is required to join a response back to its food."""
    pending_df = foods.filter(F.col("status") == PENDING).select(*IDENTITY_COLUMNS)
    return pending_df.dropna(subset=["id_alimento", "nome_alimento"]).distinct()


def build_estimate_prompts(
    pending_df: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build one `prompt` per batch, embedding its foods as JSON and listing them in `alimentos`.

    Foods are batched in name order, so batching is deterministic and variants of a food tend to
    be estimated together. Every batch except the last is full.
    """
    prefix, suffix = _split_template(template)
    batch_id = F.floor((F.col("posicao") - 1) / batch_size).alias("lote")
    entry = F.struct("posicao", F.struct(*pending_df.columns).alias("food"))
    foods_json = F.to_json("foods", {"ignoreNullFields": "false"})
    return (
        with_position(pending_df, "nome_alimento")
        .groupBy(batch_id)
        .agg(F.sort_array(F.collect_list(entry))["food"].alias("foods"))
        .select(
            "lote",
            F.concat(F.lit(prefix), foods_json, F.lit(suffix)).alias("prompt"),
            F.col("foods.nome_alimento").alias("alimentos"),
        )
    )


def extract_requested_foods(
    prompts: DataFrame, template: str = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the foods back out of prompts to inspect exactly what is sent to the model."""
    prefix, suffix = _split_template(template)
    foods_json = F.substr(
        "prompt", F.lit(len(prefix) + 1), F.length("prompt") - len(prefix + suffix)
    )
    food_schema = StructType([schemas.FOODS[name] for name in IDENTITY_COLUMNS])
    return prompts.select(
        "lote", F.inline(F.from_json(foods_json, ArrayType(food_schema)))
    )
