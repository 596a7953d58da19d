"""Table schemas. Column names are Portuguese, like the notes; the README has a glossary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

NOTE_KEY = ["owner_id", "nome_arquivo"]
DAY_KEY = ["owner_id", "data_referencia"]
NUTRIENTS = ["proteina", "gordura", "carboidrato", "caloria"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer treats as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


# Raw notes and the tables extracted from them.
NOTES = _schema(
    owner_id=LONG,
    nome_arquivo=STRING,
    modificado_em=TIMESTAMP,
    recebido_em=TIMESTAMP,
    text=STRING,
)
NOTE_VERSIONS = _schema(owner_id=LONG, nome_arquivo=STRING, modificado_em=TIMESTAMP)
UNREADABLE_FILES = _schema(caminho=STRING, motivo=STRING)
REJECTED_NOTES = _schema(
    owner_id=LONG, nome_arquivo=STRING, motivo=STRING, texto=STRING, n_falhas=LONG
)
TASKS = _schema(
    owner_id=LONG,
    nome_arquivo=STRING,
    ordem=LONG,
    data_referencia=STRING,
    foi_feito=BOOLEAN,
    categoria=STRING,
    descricao=STRING,
    quantidade_esforco=LONG,
)
MEALS = _schema(
    owner_id=LONG,
    nome_arquivo=STRING,
    ordem=LONG,
    data_referencia=STRING,
    foi_feito=BOOLEAN,
    eh_meta=BOOLEAN,
    descricao=STRING,
)
LABELS = _schema(
    owner_id=LONG,
    nome_arquivo=STRING,
    data_referencia=STRING,
    tipo=STRING,
    valor=STRING,
)
REFLECTIONS = _schema(
    owner_id=LONG, nome_arquivo=STRING, data_referencia=STRING, descricao=STRING
)
PROFILES = _schema(owner_id=LONG, ano_nascimento=LONG, altura=LONG, objetivo=STRING)

# Enriched meals and days.
ITEMS = _schema(
    owner_id=LONG,
    data_referencia=STRING,
    eh_meta=BOOLEAN,
    tem_com_com_digito=BOOLEAN,
    quantidade=STRING,
    unidade=STRING,
    alimento=STRING,
)
HEALTH_DAYS = _schema(
    owner_id=LONG,
    data_referencia=STRING,
    peso=DOUBLE,
    satisfacao=STRING,
    idade=LONG,
    altura=LONG,
    caloria_basal=DOUBLE,
)
DAYS = _schema(owner_id=LONG, data_referencia=STRING)
DAY_LABELS = _schema(
    owner_id=LONG, data_referencia=STRING, peso=STRING, satisfacao=STRING
)

# The star schema.
FOODS = _schema(
    id_alimento=LONG,
    nome_alimento=STRING,
    unidade_de_medida=STRING,
    quantidade_referencia=LONG,
    status=STRING,
    categoria_alimento=STRING,
    fonte=STRING,
    imprecisao=STRING,
    **dict.fromkeys(NUTRIENTS, LONG),
)
FOOD_DLQ = _schema(
    id_alimento_dlq=LONG,
    nome_alimento=STRING,
    unidade_observada=STRING,
    quantidade=LONG,
    motivo=STRING,
    created_at=TIMESTAMP,
)
UNIT_FACTORS = _schema(
    nome_alimento=STRING,
    unidade_observada=STRING,
    unidade_de_medida=STRING,
    fator=DOUBLE,
)
FOODS_WITH_FACTORS = StructType([*FOODS, UNIT_FACTORS["fator"]])
CALENDAR = _schema(
    id_calendario=LONG,
    data=DATE,
    dia=LONG,
    mes=LONG,
    mes_nome=STRING,
    ano=LONG,
    semana_do_ano=LONG,
    trimestre=LONG,
    eh_semana_util=BOOLEAN,
)
DIET_FACT = _schema(
    owner_id=LONG,
    data_referencia=LONG,
    id_alimento=LONG,
    quantidade=DOUBLE,
    **dict.fromkeys(NUTRIENTS, DOUBLE),
)
MATCHED_FOOD = _schema(nome_alimento=STRING, categoria_alimento=STRING)
HEALTH_FACT = _schema(
    owner_id=LONG,
    data_referencia=LONG,
    idade=LONG,
    peso=DOUBLE,
    altura=LONG,
    caloria_basal=DOUBLE,
    caloria_consumida=DOUBLE,
    caloria_total=DOUBLE,
    caloria_superavit=DOUBLE,
    horas_academia=DOUBLE,
    proteina_consumida=DOUBLE,
    meta_proteina=DOUBLE,
)
CHECK_FAILURES = _schema(teste=STRING, coluna=STRING, valor=STRING, linhas=LONG)

# Nutrient estimates and corrections.
PROMPTS = _schema(lote=LONG, prompt=STRING)
REPLIES = _schema(
    resposta_id=LONG, recebido_em=TIMESTAMP, fonte=STRING, resposta=STRING
)
MODEL_CALLS = _schema(
    resposta_id=LONG,
    fonte=STRING,
    alimentos=ArrayType(STRING),
    prompt=STRING,
    resposta=STRING,
    erro=STRING,
    tentativas=LONG,
)
TRACED_REPLIES = StructType(
    [*REPLIES, MODEL_CALLS["alimentos"], MODEL_CALLS["tentativas"]]
)
UNESTIMATED_FOODS = _schema(
    id_alimento=LONG, nome_alimento=STRING, fonte=STRING, motivo=STRING
)
ESTIMATES = _schema(
    resposta_id=LONG,
    posicao=LONG,
    recebido_em=TIMESTAMP,
    fonte=STRING,
    id_alimento=LONG,
    categoria_alimento=STRING,
    imprecisao=STRING,
    **dict.fromkeys(NUTRIENTS, LONG),
)
REJECTED_ESTIMATES = _schema(
    resposta_id=LONG, posicao=LONG, situacao=STRING, resposta=STRING
)
REVIEWS = _schema(
    revisao_id=LONG,
    id_alimento=LONG,
    revisado_em=TIMESTAMP,
    categoria_alimento=STRING,
    imprecisao=STRING,
    **dict.fromkeys(NUTRIENTS, LONG),
)

# Tables maintained by the streaming jobs.
DAILY_INTAKE = _schema(
    owner_id=LONG,
    data=DATE,
    itens=LONG,
    itens_sem_caloria=LONG,
    caloria_consumida=DOUBLE,
    proteina_consumida=DOUBLE,
    caloria_exercicio=DOUBLE,
    ultimo_lote=LONG,
)
LIVE_HEALTH_DAYS = StructType([*HEALTH_DAYS, *_schema(peso_anotado=STRING)])
UNIT_COUNTS = _schema(alimento=STRING, unidade=STRING, quantidade=LONG)
UNIT_CONFLICTS = _schema(
    nome_alimento=STRING,
    unidade_observada=STRING,
    quantidade=LONG,
    unidade_lider=STRING,
    quantidade_lider=LONG,
)
LATE_ARRIVALS = _schema(
    dia=DATE, versoes=LONG, atrasadas=LONG, ultima_chegada=TIMESTAMP
)
