"""Specs for all tables written by the jobs, grouped by layer."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notelake import schemas
from notelake.functions.dates import date_key_to_month_key, to_month_key
from notelake.sources.stored import TableSpec

_DATE_COLUMNS = ("data_referencia",)


def _partition_month(month: Column) -> Column:
    """Map invalid months and those outside 2000-2099 to partition 0.

    This keeps malformed file names from inflating the partition count.
    """
    is_valid = month.between(2000_01, 2099_12) & (month % 100).between(1, 12)
    return F.when(is_valid, month).otherwise(0)


def month_of_key(key: Column) -> Column:
    """Return the partition month for an integer yyyyMMdd date key."""
    return _partition_month(date_key_to_month_key(key))


def _key_month() -> Column:
    return month_of_key(F.col("data_referencia").cast("long"))


def _day_month() -> Column:
    return _partition_month(to_month_key(F.col("data")))


def _note_month() -> Column:
    month_prefix = F.regexp_extract(
        "nome_arquivo", r"\A20[0-9]{2}-(?:0[1-9]|1[0-2])", 0
    )
    return F.lpad(F.replace(month_prefix, F.lit("-")), 6, "0").cast("long")


def _note_keyed_spec(layer: str, name: str, schema: StructType) -> TableSpec:
    return TableSpec(layer, name, schema, _note_month, key=tuple(schemas.NOTE_KEY))


def _day_keyed_spec(
    layer: str, name: str, schema: StructType | None = None, **layout: Callable | tuple
) -> TableSpec:
    return TableSpec(layer, name, schema, key=tuple(schemas.DAY_KEY), **layout)


# Bronze: data extracted from the notes.
NOTES = TableSpec("bronze", "notas", schemas.NOTES)
TASKS = _note_keyed_spec("bronze", "notas_tarefas", schemas.TASKS)
MEALS = _note_keyed_spec("bronze", "notas_nutricao", schemas.MEALS)
LABELS = _note_keyed_spec("bronze", "notas_atributos", schemas.LABELS)
REFLECTIONS = _note_keyed_spec("bronze", "notas_introspeccao", schemas.REFLECTIONS)
ITEMS = _day_keyed_spec(
    "bronze", "notas_nutricao_enriquecida", schemas.ITEMS, sorted_by=_DATE_COLUMNS
)
HEALTH_DAYS = _day_keyed_spec(
    "bronze", "notas_atributos_enriquecido", sorted_by=_DATE_COLUMNS
)
BRONZE = (TASKS, MEALS, LABELS, REFLECTIONS, ITEMS, HEALTH_DAYS)

# Silver: cleaned and intermediate tables.
DAILY_LABELS = _day_keyed_spec("silver", "notas_atributos", schemas.DAY_LABELS)
WIDE_LABELS = TableSpec("silver", "notas_atributos_largos")
SILVER_TASKS = _day_keyed_spec("silver", "silver_notas_tarefas", schemas.TASKS)
FOOD_DLQ = TableSpec("silver", "dlq_alimento", schemas.FOOD_DLQ)
FOOD_CHECK_FAILURES = TableSpec("silver", "falhas_d_alimento", schemas.CHECK_FAILURES)
PROMPTS = TableSpec("silver", "pedidos_estimativa", schemas.PROMPTS)
REPLIES = TableSpec("silver", "respostas_estimativa", schemas.TRACED_REPLIES)
ESTIMATES = TableSpec("silver", "estimativas", schemas.ESTIMATES)
LIVE_HEALTH_DAYS = _day_keyed_spec(
    "silver", "dias_de_saude", schemas.LIVE_HEALTH_DAYS, month=_key_month
)
UNIT_FACTORS = TableSpec("silver", "fatores_de_unidade", schemas.UNIT_FACTORS)
UNIT_CONFLICTS = TableSpec(
    "silver", "conflitos_de_unidade", schemas.UNIT_CONFLICTS, key=("nome_alimento",)
)
LATE_ARRIVALS = TableSpec("silver", "atrasos_diarios", schemas.LATE_ARRIVALS)

# Gold: reporting tables.
GOLD_TASKS = _day_keyed_spec("gold", "notas_tarefas", schemas.TASKS)
CALENDAR = TableSpec("gold", "d_calendario", schemas.CALENDAR)
FOODS = TableSpec("gold", "d_alimento", schemas.FOODS, key=("id_alimento",))
DIET_FACT = _day_keyed_spec(
    "gold",
    "f_dieta_diaria",
    schemas.DIET_FACT,
    month=_key_month,
    hidden=(*schemas.MATCHED_FOOD,),
)
HEALTH_FACT = _day_keyed_spec("gold", "f_saude", schemas.HEALTH_FACT, month=_key_month)
DASHBOARD_DAYS = TableSpec("gold", "painel_dias")
DASHBOARD_ITEMS = TableSpec("gold", "painel_itens")
DAILY_INTAKE = TableSpec(
    "gold", "consumo_diario", schemas.DAILY_INTAKE, _day_month, key=("owner_id", "data")
)

# Quarantine: rows set aside so that they do not fail the job.
UNREADABLE_FILES = TableSpec("quarantine", "arquivos", schemas.UNREADABLE_FILES)
REJECTED_NOTES = _note_keyed_spec("quarantine", "notas", schemas.REJECTED_NOTES)
UNDATED_LABELS = _day_keyed_spec("quarantine", "atributos_sem_data", schemas.LABELS)
UNDATED_ITEMS = _day_keyed_spec("quarantine", "itens_sem_data", schemas.ITEMS)
REJECTED_ESTIMATES = TableSpec(
    "quarantine", "estimativas_invalidas", schemas.REJECTED_ESTIMATES
)
UNMATCHED_ESTIMATES = TableSpec(
    "quarantine", "estimativas_sem_alimento", schemas.ESTIMATES
)
UNMATCHED_REVIEWS = TableSpec("quarantine", "revisoes_sem_alimento", schemas.REVIEWS)
OPEN_CONFLICTS = TableSpec("quarantine", "conflitos_sem_fator", schemas.UNIT_FACTORS)
FAILED_PROMPTS = TableSpec("quarantine", "pedidos_sem_resposta", schemas.MODEL_CALLS)
UNESTIMATED_FOODS = TableSpec(
    "quarantine", "alimentos_sem_estimativa", schemas.UNESTIMATED_FOODS
)

# State: data that incremental jobs persist between runs.
NOTE_VERSIONS = _note_keyed_spec("state", "versoes_de_notas", schemas.NOTE_VERSIONS)
FOODS_IN_FACTS = TableSpec("state", "alimentos_nos_fatos", schemas.FOODS_WITH_FACTORS)
STALE_DAYS = TableSpec("state", "dias_por_atualizar", schemas.DAYS)
CURRENT_ESTIMATES = TableSpec(
    "state", "estimativas_vigentes", schemas.ESTIMATES, key=("id_alimento",)
)
UNIT_COUNTS = TableSpec(
    "state", "mencoes_por_unidade", schemas.UNIT_COUNTS, key=("alimento", "unidade")
)

# Merge targets, which need periodic compaction.
KEYED_TABLES = tuple(
    spec for spec in [*globals().values()] if isinstance(spec, TableSpec) and spec.key
)
