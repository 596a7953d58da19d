import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from notelake.llm import queries, seating
from notelake.llm.language_model import Prior, train_language_model
from notelake.llm.parcels import Exchange, Mail, Parcel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, run_duckdb_query, split_words
from tests.support import assert_rows_equal, rows_of

BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def compute_baseline_scores(train_rows, rows):
    counts = Counter(
        token for _, text, *_ in train_rows for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(count > 0 for count in token_counts), score


def compute_seating_weights(num_customers, discount):
    """Enumerate all Chinese restaurant process seatings and sum their weights by table count."""
    seatings = [([], 1.0)]
    for _ in range(num_customers):
        seatings = [([*tables, 1], weight) for tables, weight in seatings] + [
            ([*tables[:i], size + 1, *tables[i + 1 :]], weight * (size - discount))
            for tables, weight in seatings
            for i, size in enumerate(tables)
        ]
    return np.bincount(
        [len(tables) for tables, _ in seatings], [weight for _, weight in seatings]
    )


def test_held_out_likelihood_exceeds_baseline(spark, medium_data):
    rows = run_duckdb_query(
        medium_data, "documents", "SELECT doc_id, text FROM documents"
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores = queries.language_model_scores(spark, medium_data).toPandas()
    assert_rows_equal(
        list(scores[list(BASELINE_COLUMNS)].itertuples(index=False)),
        list(compute_baseline_scores(train_rows, rows)),
    )
    train_scores = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(train_scores.doc_id) == {doc_id for doc_id, _ in train_rows}
    assert set(scores.train_tokens) == {train_scores.n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.95
    assert ((held_out.score - held_out.base_score) / held_out.n_tokens).median() > 0.3


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    unseen = [(50, "never seen one", None)]
    eval_docs = documents(spark, EDGE_CASE_ROWS + unseen, clashing=True)
    scores = rows_of(train_language_model(docs, burn_in=1, samples=1).score(eval_docs))
    assert_rows_equal(
        [row[:4] for row in scores],
        list(compute_baseline_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS + unseen)),
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1 for *_, score, perplexity in scores
    )
    retrained = train_language_model(docs.repartition(7), burn_in=1, samples=1)
    assert_rows_equal(retrained.score(eval_docs), scores)


def test_relays_and_shard_replicas_do_not_change_scores(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    direct_scores = train_language_model(docs, burn_in=1, samples=1).score(docs)
    relayed_model = train_language_model(docs, burn_in=1, samples=1, fan_out=4)
    assert_rows_equal(relayed_model.score(docs, bytes_per_shard=10_000), direct_scores)


def test_text_probabilities_sum_to_one(spark):
    """Texts of up to two words determine the Markov chain, so the total is a geometric series."""
    train_docs = documents(
        spark, [(n, "a b " * (n % 5) + "a a c" * (n % 2)) for n in range(400)]
    )
    model = train_language_model(
        train_docs, Prior(0.5, 1.0, 0.5, 1.0), burn_in=1, samples=2
    )
    symbols = ["a", "b", "c", "unknown"]
    texts = [
        " ".join(words) for size in range(3) for words in product(symbols, repeat=size)
    ]
    scores = dict(
        rows_of(model.score(documents(spark, enumerate(texts))), "doc_id", "score")
    )
    probs = {text: 10 ** scores[doc_id] for doc_id, text in enumerate(texts)}
    transitions = np.array(
        [[probs[f"{x} {y}"] / probs[x] for y in symbols] for x in symbols]
    )
    nonempty_probs = np.array([probs[x] for x in symbols]) @ np.linalg.inv(
        np.eye(4) - transitions
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1)
    assert probs["a b"] > 100 * probs["b a"]
    assert model.score(documents(spark, [])).count() == 0


def test_model_trained_on_empty_corpus(spark):
    model = train_language_model(documents(spark, []), burn_in=1, samples=1)
    assert rows_of(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]


@pytest.mark.parametrize(("discount", "weight"), [(0.8, 0.3), (0.3, 2.0)])
def test_sampled_table_counts_match_exact_distribution(discount, weight):
    num_samples = 40_000
    table_counts = seating.sample_table_counts(
        np.full(num_samples, 6),
        np.full(num_samples, weight),
        discount,
        np.random.default_rng(0),
    )
    expected = compute_seating_weights(6, discount) * weight ** np.arange(7)
    frequencies = np.bincount(table_counts, minlength=7) / num_samples
    assert frequencies == pytest.approx(expected / expected.sum(), abs=0.01)


@pytest.mark.parametrize("weight", [0.01, 3.0, 60.0, 2000.0])
def test_table_counts_stay_consistent_beyond_tabulated_range(weight):
    limit = seating.MAX_TABULATED_CUSTOMERS
    customers = np.tile([1, limit, limit + 1, 10**10], 4000)
    weights = np.full(len(customers), weight)
    table_counts = seating.sample_table_counts(
        customers, weights, 0.8, np.random.default_rng(0)
    )
    mean_single, mean_at_limit, mean_above_limit, mean_large = table_counts.reshape(
        -1, 4
    ).mean(axis=0)
    assert mean_single == 1
    assert mean_above_limit == pytest.approx(mean_at_limit, rel=0.03)
    assert mean_large == pytest.approx(1 + weight / 0.8, rel=0.03)


def test_array_serialization_round_trip():
    arrays = [
        np.array([0, -1, 2**63 - 1, -(2**63)]),
        np.array([], np.int64),
        np.arange(1000),
    ]
    unpacked = Parcel.of(1, "kind", 2, *arrays).arrays()
    assert [array.tolist() for array in unpacked] == [
        array.tolist() for array in arrays
    ]


def run_exchange(exchange, messages):
    """Route messages locally and return each recipient's inbox and the maximum relay fan-out."""
    max_fan_out = 0
    for span in [*exchange._spans[1:], None]:
        inboxes = defaultdict(list)
        for message in messages:
            inboxes[message.to].append(message)
        if span is None:
            return inboxes, max_fan_out
        relayed = [
            [*exchange._relay(["x"], span, dest, {"x": inbox})]
            for dest, inbox in inboxes.items()
        ]
        messages = sum(relayed, [])
        max_fan_out = max(max_fan_out, *map(len, relayed))


@pytest.mark.parametrize(("shards", "copies"), [(5, 1), (64, 1), (100, 3)])
def test_exchange_routes_requests_and_replies_with_bounded_fan_out(shards, copies):
    exchange = Exchange(shards, 8, copies)
    rng = np.random.default_rng(0)
    word_keys = rng.integers(-(2**63), 2**63, 3000)
    keys_by_block = {
        block << 24: np.sort(rng.choice(word_keys, 2000)) for block in range(20)
    }
    sent = [
        list(exchange.send("x", block, keys, keys))
        for block, keys in keys_by_block.items()
    ]
    inboxes, max_fan_out = run_exchange(exchange, sum(sent, []))
    assert max(max_fan_out, *map(len, sent)) <= exchange.fan_out

    replies, shard_by_key = [], {}
    for dest, messages in inboxes.items():
        requests = Mail.of(messages)
        (received,) = requests.as_sent()
        assert {shard_by_key.setdefault(key, dest % shards) for key in received} == {
            dest % shards
        }
        replies += exchange.reply("x", requests, ~received)
    assert {dest // shards for dest in inboxes} == set(range(copies))
    reply_inboxes, _ = run_exchange(exchange, replies)
    for block, keys in keys_by_block.items():
        assert exchange.gather(keys, reply_inboxes[block]).tolist() == [
            (~keys).tolist()
        ]
