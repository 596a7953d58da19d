"""Small input tables of edge-case rows. All data is synthetic, including the malformed text."""

import json
import random
from datetime import date, timedelta

from tests.support import utc

OWNERS = [-1, 0, 7, 2**62]
# The date range crosses week, month and year boundaries.
DAYS = [str(date(2025, 11, 24) + timedelta(days=n)) for n in range(60)]
EDGE_CASE_DAYS = [
    "2026-07-08",
    "2026-02-30",
    "2026-7-02",
    "20260713",
    "1970-01-01",
    "2051-01-01",
    "2026-13-01",
    "2026-07-02\n",
    "Sem título",
    "",
    "-",
    "1" * 19,
]
WEIGHTS = [
    "80,4",
    "79.9",
    "81",
    "80",
    "88",
    "72,0",
    "804",
    "",
    "80kg",
    "nan",
    "7d",
    "80,,1",
    " 80",
]
QUANTITIES = [
    "1",
    "2",
    "0.50",
    "0.5",
    "100",
    "150",
    "10.000",
    "0",
    "1500",
    "1e3",
    "",
    "-1",
    "1,5",
]
UNITS = ["grama", "mililitro", "unidade", "hora", "fatia", "kgrama", None]
EDGE_CASE_LABELS = [
    "",
    "p.s.",
    "`a`",
    "idade",
    "data",
    "owner_id",
    "Peso",
    "rotulo_",
    "a b",
    "a_b",
]

FOODS = [
    (1, "arroz", "grama", 100, "REVISADO", "cereal", "manual", "Baixo", 3, 0, 28, 130),
    (2, "ovo", "unidade", 1, "ENRIQUECIDO", "ovos", "m1", "Médio", 6, 5, 1, 70),
    (
        3,
        "academia",
        "hora",
        1,
        "REVISADO",
        "exercicio",
        "manual",
        "Baixo",
        0,
        0,
        0,
        -400,
    ),
    (3, "corrida", "hora", 1, "ENRIQUECIDO", "exercicio", "m1", "Alto", 0, 0, 0, -600),
    (None, "whey", "grama", 50, "ENRIQUECIDO", None, None, "Alto", 40, None, 3, 200),
    (6, "agua", "mililitro", 100, "revisado", "bebida", "m1", "Baixo", 1, 0, 0, 0),
    (7, "feijao", "grama", 0, "ENRIQUECIDO", "leguminosa", "m2", "Alto", 5, 1, 14, 76),
    (8, "arroz doce", "grama", 100, "PENDENTE"),
    (9, "passo", None, None, "PENDENTE"),
    (2**63 - 1, 'bolo "da vó" {x} \\', "fatia", 1, "PENDENTE"),
    (11, "pao", "fatia", 1, None, "padaria", None, None, -3, 1, 12, 65),
    (None, None, "unidade", 1, "PENDENTE"),
]
UNKNOWN_FOODS = ["arrroz", "aroz", "arrozz", "feijai", "feijaio", "", "a|b", None]

MEAL_LINES = [
    "100g de arroz + 2 ovos",
    "2 paes com 30g de queijo + cafe com leite",
    "[academia - 90min]",
    "[[corrida - 7.5min]]",
    "[academia - 30 min]",
    "1.5 copos de agua+ovos+",
    "0 scoop de whey + 0.10 scoops whey",
    "comida com 2 ovos com\t3 paes",
    "passos - 10.000",
    "1,5 l de agua + 1kg de feijao",
    "",
    "\t2 fatias de pao\t",
]
NOTE_TEXTS = [
    "Peso: 80,0\nSatisfação: 4\n## Tarefas\n- [x] Estudo: Ler ++\n## Nutrição\n"
    "- [X] 200g de arroz + 2 ovos\n- [x] [Academia - 90min]\n## Reflexão\nDia ótimo.\n\n  Fim. ",
    "\ufeffPeso: 81\r\nPeso:\r## Nutrição\r\n  - [x] 1½ copo\r\n- [ ] a - [x] b\r\n- [x]",
    "## Tarefas\n- [ ] a: b\n## Nota: x\n: vazio\n## Tarefas\n- [x] :\n"
    "## Reflexão\na ## b\n## Reflexão",
    "Peso: 79\n## Nutrição\n- [x] 300g de arroz doce + 1 novidade\n",
    "## Tarefas\n- [x] sem categoria\nprosa\n",
    "## Nutrição\n- [x] ovo\n### Jantar\n- [x] pao",
    "# Tarefas\n- [x] a: b",
    " \n\t\n## \n## ",
    "",
    None,
]


def make_estimate(food_id, **overrides) -> dict:
    nutrients = {"proteina": 2, "gordura": 3, "carboidrato": 25, "caloria": 140}
    return {
        "id_alimento": food_id,
        "categoria_alimento": "doce",
        "imprecisao": "Médio",
        **nutrients,
        **overrides,
    }


REPLY_TEXTS = [
    json.dumps(
        [
            make_estimate(8),
            make_estimate(8, caloria=150),
            make_estimate(1),
            make_estimate(404),
        ]
    ),
    json.dumps(
        [make_estimate(2, caloria=77), make_estimate(3, caloria=-500, extra=[1])],
        indent=2,
    ),
    json.dumps(
        [
            make_estimate(2, proteina=1.0),
            make_estimate("2"),
            make_estimate(2**63),
            5,
            None,
            [],
            make_estimate(9),
        ]
    ),
    json.dumps(
        [
            make_estimate(7, imprecisao="alto"),
            make_estimate(7, categoria_alimento=1),
            make_estimate(11),
        ]
    ),
    json.dumps(make_estimate(8)),
    json.dumps([make_estimate(8)])[:-5],
    "```json\n[]\n```",
    "[] e mais",
    " [] ",
    "",
    None,
]


def _with_duplicates(rows: list, rng: random.Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5 + 1)
    rng.shuffle(all_rows)
    return all_rows


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(5)
    pick = rng.choice
    files = [
        (owner, f"{day}{suffix}.md", day)
        for owner in OWNERS
        for day in DAYS + EDGE_CASE_DAYS
        for suffix, probability in (("", 0.9), (".conflito", 0.15))
        if rng.random() < probability
    ]
    tasks = []
    meals = []
    labels = []
    reflections = []
    items = []
    for owner, name, day in files:
        for position in range(rng.randrange(4)):
            text = pick(
                ["ler", "ler +", "ler  +++", "c++", "++", "a ++++", "a\t+", "a + +", ""]
            )
            tasks.append(
                (
                    owner,
                    name,
                    position,
                    day,
                    pick([True, False]),
                    pick(["casa", ""]),
                    text,
                )
            )
            meals.append(
                (
                    owner,
                    name,
                    position,
                    day,
                    rng.random() < 0.8,
                    False,
                    pick(MEAL_LINES),
                )
            )
        label_values = {
            "peso": pick(WEIGHTS) if owner else "",
            "satisfacao": pick(["1", "2", "3", "4", "5", "5", "10", ""]),
            "gordura corporal": pick(["20%", "18,5", "19.5%", "%", "20%%", "", "", ""]),
            pick(EDGE_CASE_LABELS): pick(["", "x", "é", "😀", "\uffee"]),
        }
        labels += [
            (owner, name, day, k, v)
            for k, v in label_values.items()
            if rng.random() < 0.8
        ]
        reflections.append(
            (owner, name, day, pick([None, "", "dia bom 😀", "dia ruim"]))
        )
        for _ in range(rng.randrange(12)):
            food, unit = pick(FOODS[:3] + FOODS)[1:3]
            food = pick(UNKNOWN_FOODS) if rng.random() < 0.1 else food
            unit = pick(UNITS) if rng.random() < 0.3 else unit
            unit = "unidade" if food == "pao" and rng.random() < 0.7 else unit
            items.append(
                (owner, day, pick([True, False]), False, pick(QUANTITIES), unit, food)
            )

    file_names = [f"{day}.md" for day in DAYS[:12] + EDGE_CASE_DAYS] + [
        "a.MD",
        "a.md.bak",
        "velhas/a.md",
    ]
    notes = [
        (
            owner,
            name,
            saved_at,
            saved_at + timedelta(hours=pick([0, 24, 25, 900])),
            pick(NOTE_TEXTS),
        )
        for owner in OWNERS
        for name in file_names
        for saved_at in (utc(2026, 6, 1, 23, 59), utc(2026, 6, 30), utc(2026, 7, 2, 1))
        if rng.random() < 0.5
    ]
    replies = [
        (reply_id, utc(2026, 1, 1 + reply_id % 2), pick(["m1", "m2", None]), text)
        for reply_id, text in enumerate(REPLY_TEXTS * 2)
    ]
    reviews = [
        (1, 2, utc(2026, 1, 2), "ovos", "Médio", 7, 5, 1, 75),
        (2, 2, utc(2026, 1, 2), None, "Baixo", 8, None, 1, 70),
        (3, 1, utc(2026, 1, 1), "cereal", "Médio", 3, 0, 28, None),
        (4, 404, utc(2026, 1, 1), "x", "Alto", 1, 1, 1, 175),
        (5, None, utc(2026, 1, 1), "x", "Alto", 1, 1, 1, 1),
        (6, None, utc(2026, 1, 1), "x", "Alto", 1, 1, 1, 1),
        (7, 3, utc(2026, 1, 1), "exercicio", "Baixo", 0, 0, 0, -450),
    ]
    dlq = [
        (1, "arroz", "unidade", 1, "Unidade Alternativa", utc(2026, 1, 1)),
        (None, "arroz", None, 2, "Unidade Alternativa", utc(2026, 1, 1)),
        (None, None, "grama", 2, "Unidade Alternativa", utc(2026, 1, 1)),
        (4, "arroz doce", "hora", 2, "Unidade Alternativa", utc(2026, 1, 1)),
    ]
    base_tables = {
        "notas": notes,
        "notas_tarefas": tasks,
        "notas_nutricao": meals,
        "notas_atributos": labels,
        "notas_introspeccao": reflections,
        "notas_nutricao_enriquecida": items,
        "d_alimento": FOODS,
        "dlq_alimento": dlq,
        "respostas_estimativa": replies,
        "revisoes_alimento": reviews,
    }
    profiles = [
        (-1, 1990, None, "Cutting"),
        (7, None, 165, "bulking"),
        (0, 2030, 170, ""),
    ]
    return {name: _with_duplicates(rows, rng) for name, rows in base_tables.items()} | {
        "perfis": profiles
    }
