import pytest

from notelake import schemas
from notelake.operators import meals
from tests.support import make_df, rows_of

LONG_MEAL_TEXT = "sopa mexida devagar " * 5000 + "fim"
EXPECTED_ITEMS_BY_LINE = {
    "100g de arroz + 2 ovos": [("100", "grama", "arroz"), ("2", "unidade", "ovo")],
    "2 paes com 30g de queijo": [("2", "unidade", "pao"), ("30", "grama", "queijo")],
    "cafe com leite": [("1", "unidade", "cafe com leite")],
    f"{'1' * 60} copos de cha": [("2" * 60 + "00", "mililitro", "cha")],
    f"corrida - {'6' * 60}min": [("1" * 59 + ".10", "hora", "corrida")],
    "2 copos de leite": [("400", "mililitro", "leite")],
    "1 xicara de cafe": [("200", "mililitro", "cafe")],
    "1 pratinho de salada": [("250", "grama", "salada")],
    "1 prato com feijao": [("500", "grama", "feijao")],
    "2 scoops de whey": [("30", "grama", "whey")],
    "0.33 scoop de whey": [("4.95", "grama", "whey")],
    "1.5 copo de suco": [("300", "mililitro", "suco")],
    "0.0001 scoop de sal": [("0.0015", "grama", "sal")],
    "0.3333333333333333333 copo de suco": [
        ("66.66666666666666666", "mililitro", "suco")
    ],
    f"{10**25} pratos de sopa": [(str(500 * 10**25), "grama", "sopa")],
    "corrida - 0.2999999999999999999min": [("0.00", "hora", "corrida")],
    "0 copos de suco": [("0", "mililitro", "suco")],
    "3 fatias de pao": [("3", "fatia", "pao")],
    "2 limoes + 3 vagens + 2 pasteis": [
        ("2", "unidade", "limao"),
        ("3", "unidade", "vagem"),
        ("2", "unidade", "pastel"),
    ],
    "30min de corrida": [("0.50", "hora", "corrida")],
    "[academia - 90min]": [("1.50", "hora", "academia")],
    "corrida - 7.5min": [("0.13", "hora", "corrida")],
    "[passos - 10.000]": [("10.000", None, "passo")],
    "[academia - 30 min]": [("30", "unidade", "min")],
    "1,5 l de agua": [("5", "l", "agua")],
    "200ml desnatado": [("200", "mililitro", "snatado")],
    "1kg de frango": [("1", "kgrama", "frango")],
    "2 colheres de mel": [("2", "unidade", "colhere de mel")],
    "ovos+pao": [("1", "unidade", "ovos"), ("1", "unidade", "pao")],
    "arroz +": [("1", "unidade", "arroz"), ("1", "unidade", None)],
    "comida com 2 ovos": [
        ("1", "unidade", None),
        ("1", "unidade", "ida"),
        ("2", "unidade", "ovo"),
    ],
    LONG_MEAL_TEXT: [("1", "unidade", LONG_MEAL_TEXT)],
    f"{LONG_MEAL_TEXT} - 2": [("2", None, LONG_MEAL_TEXT)],
}


def make_meals_df(spark, *texts, done=True):
    rows = [
        (owner_id, "a.md", 0, "2026-07-02", done, False, text)
        for owner_id, text in enumerate(texts)
    ]
    return make_df(spark, schemas.MEALS, rows)


@pytest.fixture(scope="module")
def items(spark):
    enriched = meals.enrich_meals(make_meals_df(spark, *EXPECTED_ITEMS_BY_LINE))
    return rows_of(enriched, "owner_id", "quantidade", "unidade", "alimento")


@pytest.mark.parametrize(
    ("number", "line"),
    list(enumerate(EXPECTED_ITEMS_BY_LINE)),
    ids=lambda v: str(v)[:40],
)
def test_parses_meal_line_into_items(items, number, line):
    assert [item[1:] for item in items if item[0] == number] == EXPECTED_ITEMS_BY_LINE[
        line
    ]


def test_unchecked_lines_produce_no_items(spark):
    assert meals.enrich_meals(make_meals_df(spark, "2 ovos", done=False)).isEmpty()


def test_positions_are_sequential_across_items_and_side_dishes(spark):
    split_items = meals.split_meal_items(
        make_meals_df(spark, "cha + pao com 2 ovos + uva")
    )
    assert rows_of(split_items, "posicao", "tem_com_com_digito", "item") == [
        (0, False, "cha"),
        (1, True, "pao"),
        (2, True, "2 ovo"),
        (3, False, "uva"),
    ]


def test_supports_custom_unit_conversions(spark):
    measures = meals.HOUSEHOLD_MEASURES | {"kg": (1000, "g")}
    enriched = meals.enrich_meals(
        make_meals_df(spark, "0.25kg de frango"), measures=measures
    )
    assert rows_of(enriched, "quantidade", "unidade") == [("250", "grama")]
