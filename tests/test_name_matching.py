"""Test optimized name matching against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import cycle

import pytest

from notelake import schemas
from notelake.operators import similar_foods
from notelake.operators.components import connected_components
from notelake.operators.similar_foods import retrieve_similar_foods
from notelake.operators.spelling import cluster_food_names
from tests.support import assert_rows_equal, make_df, recorded_tasks


def generate_random_foods() -> list[dict]:
    rng = random.Random(3)
    vocabulary = list("abcdefghijklmnopqr") + ["é", "😀"]
    names = {
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 22))) for _ in range(300)
    }
    names |= {f"arroz  light marca{n}" for n in range(60)} | {"", "  "}
    names |= {f"{' '.join(vocabulary[:14])} marca{n % 50} lote{n}" for n in range(150)}
    return [
        {
            "nome_alimento": name,
            "unidade_de_medida": rng.choice(["grama", "grama", "grama", "fatia", None]),
            "status": rng.choice(
                ["PENDENTE", "PENDENTE", "ENRIQUECIDO", "REVISADO", "OK"]
            ),
            "caloria": rng.choice([None, *range(9)]),
        }
        for name in sorted(names)
    ]


def brute_force_top_matches(
    foods: list[dict], count: int, threshold: float
) -> list[tuple]:
    result = []
    for food in foods:
        tokens = set(food["nome_alimento"].split())
        matches = []
        if food["status"] != "PENDENTE" or not food["unidade_de_medida"] or not tokens:
            continue
        for name, unit, status, calories in (candidate.values() for candidate in foods):
            score = len(tokens & set(name.split())) / len(tokens | set(name.split()))
            is_known = status in ("ENRIQUECIDO", "REVISADO") and calories is not None
            if is_known and unit == food["unidade_de_medida"] and score >= threshold:
                matches.append((-score, status != "REVISADO", name, calories))
        for rank, (score, _, name, calories) in enumerate(
            sorted(matches)[:count], start=1
        ):
            result.append((food["nome_alimento"], rank, name, -score, calories))
    return result


@pytest.mark.parametrize(("count", "threshold"), [(3, 0.5), (5, 0.3), (1, 0.7)])
def test_similar_foods_match_brute_force_for_short_and_long_names(
    spark, count, threshold
):
    foods = generate_random_foods()
    foods_with_duplicates = make_df(spark, schemas.FOODS, foods + foods[:20])
    actual = retrieve_similar_foods(foods_with_duplicates, count, threshold)
    assert_rows_equal(actual, brute_force_top_matches(foods, count, threshold))


def generate_short_name_foods(words: int, count: int) -> list[dict]:
    """Generate pending and known foods with six-word names, in groups of six sharing four words."""
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(words)]
    prefixes = [rng.sample(vocabulary, 4) for _ in range(count // 6)]
    names = {" ".join(prefix + rng.sample(vocabulary, 2)) for prefix in prefixes * 6}
    return [
        {
            "nome_alimento": name,
            "unidade_de_medida": "g",
            "status": status,
            "caloria": 1,
        }
        for name, status in zip(
            sorted(names), cycle(["PENDENTE", "REVISADO", "ENRIQUECIDO"])
        )
    ]


@pytest.mark.parametrize("common", [0, 15])
def test_similar_foods_match_brute_force_regardless_of_common_words(
    spark, monkeypatch, common
):
    monkeypatch.setattr(similar_foods, "COMMON_KEYS", common)
    foods = generate_short_name_foods(words=30, count=300)
    actual = retrieve_similar_foods(make_df(spark, schemas.FOODS, foods + foods[::2]))
    assert_rows_equal(actual, brute_force_top_matches(foods, 3, 0.5))


def test_rare_subsets_and_duplicate_rows_are_not_shuffled(spark):
    foods = generate_short_name_foods(words=2000, count=600)
    foods_with_duplicates = make_df(spark, schemas.FOODS, foods + foods[:2] * 5000)
    with recorded_tasks(spark) as tasks:
        assert_rows_equal(
            retrieve_similar_foods(foods_with_duplicates),
            brute_force_top_matches(foods, 3, 0.5),
        )
    # A six-word name has 42 subsets large enough to meet the similarity threshold.
    assert sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    ) < 15 * len(foods)


def test_similar_foods_handle_blank_and_duplicate_names(spark):
    pending = [
        ("suco uva", "ml"),
        ("suco uva", "ml"),
        ("suco uva", "g"),
        ("suco uva", None),
    ]
    pending += [(None, "ml"), ("", "ml"), (" ", "ml")]
    known = [("uva  suco uva", "ml", "ENRIQUECIDO", 1)] * 4 + [
        ("uva", "ml", "ENRIQUECIDO", 2)
    ]
    known += [("suco uva", unit, "REVISADO", 3) for unit in ("ml", "g", None)]
    known += [("suco", "g", "REVISADO", 4), ("uva suco", "ml", "REVISADO", None)]
    known += [
        ("uva suco", "g", None, 5),
        (None, "ml", "REVISADO", 6),
        ("", "ml", "REVISADO", 7),
    ]
    columns = ["nome_alimento", "unidade_de_medida", "status", "caloria"]
    foods = [
        dict(zip(columns, row))
        for row in [*known, *((*p, "PENDENTE") for p in pending)]
    ]
    expected_matches = [
        (1, "suco uva", 1.0, 3),
        (2, "uva  suco uva", 1.0, 1),
        (3, "suco", 0.5, 4),
    ]
    actual = retrieve_similar_foods(make_df(spark, schemas.FOODS, foods))
    assert_rows_equal(actual, [("suco uva", *match) for match in expected_matches])
    assert_rows_equal(retrieve_similar_foods(make_df(spark, schemas.FOODS, [])), [])


def test_long_names_with_common_words_produce_few_candidates(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(60)]
    names = [rng.sample(vocabulary, 10) for _ in range(600)]
    names += [[*name[:7], *rng.sample(vocabulary, 3)] for name in names[1:100]]
    names += [[f"r{n}" for n in range(size // 3, size)] for size in range(8, 220, 5)]
    foods = [
        {
            "nome_alimento": " ".join(name),
            "unidade_de_medida": "g",
            "status": status,
            "caloria": 1,
        }
        for name, status in zip(names, cycle(["PENDENTE", "REVISADO"]))
    ]
    candidates = []
    find_candidates = similar_foods.long_name_candidates

    def capture_candidates(*args):
        candidates.append(find_candidates(*args))
        return candidates[0]

    monkeypatch.setattr(similar_foods, "long_name_candidates", capture_candidates)
    actual = retrieve_similar_foods(make_df(spark, schemas.FOODS, foods))
    assert_rows_equal(actual, brute_force_top_matches(foods, 3, 0.5))
    assert candidates[0].count() < 0.02 * (len(foods) / 2) ** 2


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_names_one_edit_apart_are_clustered_transitively(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("ab:😀", k=rng.randrange(4, 8))) for _ in range(500)]
    names += ["x" * 300 + "y", "x" * 300, "", "ovo", "uva", "ova"]
    name_counts = Counter(names)
    clusters = {name: {name} for name in name_counts}
    for a in name_counts:
        for b in name_counts:
            if (
                min(len(a), len(b)) >= 5
                and b not in clusters[a]
                and is_one_edit_apart(a, b)
            ):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda n: (-name_counts[n], n)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    items = make_df(
        spark, schemas.ITEMS, [{"alimento": name} for name in [*names, None]]
    )
    assert_rows_equal(cluster_food_names(items), expected)


def test_clusters_very_long_names(spark):
    name = "".join(random.Random(8).choices("abcdé ", k=50_000))
    names = [name, name, name[:30_000] + name[30_001:], "x" + name, name[::-1]]
    clusters = cluster_food_names(
        make_df(spark, schemas.ITEMS, [{"alimento": n} for n in names])
    )
    expected = [(name, 3)] * 3 + [(name[::-1], 1)]
    assert_rows_equal(clusters.select("nome_canonico", "nomes_no_grupo"), expected)


def test_connected_components_on_large_chain_and_star_graphs(spark):
    chain = list(range(1500))
    random.Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 6000)),
        (7000, 7000),
    ]
    expected = [(n, 0) for n in range(1, 1500)] + [
        (n, 5000) for n in [*range(5001, 6000), 9000]
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )
