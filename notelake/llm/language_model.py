"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the full corpus.

The model uses the Chinese restaurant process representation: each context word has a restaurant
whose customers are the tokens that follow it. Each table adds a customer to a shared parent
restaurant, whose base distribution is uniform over the vocabulary plus one unknown word. Gibbs
sweeps sample the table counts, and a token's probability is its predictive probability averaged
over the final sweeps.

The model is not pruned, so it stays sharded. Bigrams ("dishes") are partitioned by (context, word),
which spreads even the most frequent context across shards. Each word's totals are stored in its
word shard ("home"). In each sweep, bigram shards resample their table counts and send them to the
word shards, which reply with newly sampled weights. Given those weights, the bigram shards are
conditionally independent.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.functions.columns import evaluate_once
from notelake.llm.parcels import (
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    Mail,
    Parcel,
    to_arrow_table,
    apply_per_shard,
    build_inbox,
    delta_encode,
)
from notelake.llm.seating import sample_new_table_factor, sample_table_counts
from notelake.llm.texts import (
    BATCH_BYTES,
    Words,
    iter_block_slices,
    hash_words,
    prepare_workers,
    segment_sums,
    splitmix64,
    sanitize_text,
)
from notelake.operators.skew import repartition_scan
from notelake.scratch import shuffles_released, stage, staged

# Code of the end-of-text token, which is also the context of a text's first word.
BOUNDARY_TOKEN = 0
# Up to SHORT_CODES frequent words, from a sample of about SHORT_CODE_TEXTS texts, get small integer
# codes; the rest use 62-bit hashes. This reduces message size without affecting the counts.
SHORT_CODES, SHORT_CODE_TEXTS = 1 << 20, 20_000
# A block sends each distinct bigram only once, so use the largest size a batch allows.
BLOCK_BYTES = BATCH_BYTES
MIN_SHARDS = 12
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDOCOUNT = 0.1
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Prior:
    """Discount (between 0 and 1) and strength (positive) for the bigram and parent levels."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0

    def parent_share(self, parent: "Parent") -> float:
        """Return the pseudocount that the parent's prior adds to each word."""
        return (self.parent_strength + self.parent_discount * parent.tables) / (
            parent.words + 1
        )


class Parent(NamedTuple):
    """Corpus and parent restaurant totals after a Gibbs sweep."""

    tokens: float = 0
    words: float = 0
    customers: float = 0
    tables: float = 0
    popularity: float = 0


class _Block:
    """A block of tokenized texts, with tokens stored as indices into its sorted `words`."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray):
        self.words = words
        self.tokens = tokens
        self.contexts = np.roll(tokens, 1)
        bigrams, self.dish_of = np.unique(
            self.contexts << 32 | tokens, return_inverse=True
        )
        self.dishes = words[bigrams >> 32], words[bigrams & 0xFFFFFFFF]

    @classmethod
    def of(cls, texts: pa.Array, frequent_words: pd.Index) -> "_Block":
        tokenized = Words.of(pc.ascii_lower(texts))
        hashes = hash_words(tokenized.distinct).view(np.int64)
        rank = frequent_words.get_indexer(hashes)
        codes = np.where(rank >= 0, rank + 1, hashes & (1 << 62) - 1 | 1 << 62)
        words, indices = np.unique(
            np.append(codes, BOUNDARY_TOKEN), return_inverse=True
        )
        return cls(
            words,
            np.insert(indices[tokenized.tokens], tokenized.bounds[1:], indices[-1]),
        )


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(contexts) + words


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _load_shard_arrays(messages: list[Parcel], num_arrays: int) -> list[np.ndarray]:
    """Load a shard's stored arrays (empty if there are none), delta-decoding the first."""
    deltas, *rest = (
        messages[0].arrays() if messages else np.empty((num_arrays, 0), np.int64)
    )
    return [deltas.cumsum(), *rest]


def _aggregate_bigram_counts(messages: list[Parcel]) -> tuple[np.ndarray, ...]:
    """Return the sorted codes and each distinct bigram's context index, word index and count."""
    contexts, words, counts = Mail.of(messages, 3).as_sent()
    codes = pd.Index(np.union1d(pd.unique(contexts), pd.unique(words)))
    bigrams = codes.get_indexer(contexts) << 32 | codes.get_indexer(words)
    del contexts, words
    counts = counts[np.argsort(bigrams)]
    bigrams.sort()
    group_starts = np.flatnonzero(np.diff(bigrams, prepend=-1))
    bigrams = bigrams[group_starts]
    counts = np.add.reduceat(counts, group_starts)
    return codes.to_numpy(), bigrams >> 32, bigrams & 0xFFFFFFFF, counts


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def _map_document_blocks(
    docs: DataFrame,
    frequent_words: Broadcast,
    map_block: Callable[[int, _Block, pa.Array], Iterable[Parcel]],
) -> DataFrame:
    """Map each block of documents to messages. Sorting keeps blocks stable across task retries."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[span]
            for batch in batches
            for span in iter_block_slices(batch["text"], BLOCK_BYTES)
        )
        for block_id, batch in enumerate(blocks, TaskContext.get().partitionId() << 24):
            block = _Block.of(batch["text"], frequent_words.value)
            yield from to_arrow_table(
                map_block(block_id, block, batch["doc_id"])
            ).to_batches()

    df = repartition_scan(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return df.sortWithinPartitions("doc_id", "text").mapInArrow(
        map_partition, MESSAGE_SCHEMA
    )


def _plan_vocabulary_and_shards(
    docs: DataFrame, shard_tokens: int
) -> tuple[pd.Index, int]:
    """Use a sample to choose the word hashes that get short codes and the number of shards."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_block_slices(batch["text"]):
                tokenized = Words.of(pc.ascii_lower(batch["text"][span]))
                hashes = hash_words(tokenized.distinct).view(np.int64)
                yield pa.record_batch(
                    {"hash": hashes, "n": np.bincount(tokenized.tokens)}
                )

    sampling_factor = docs.count() // SHORT_CODE_TEXTS + 1
    sample = repartition_scan(
        docs.filter(F.xxhash64("doc_id", "text") % sampling_factor == 0).select("text")
    )
    counts = sample.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "hash long, n long"
    )
    with staged(counts.groupBy("hash").agg(F.sum("n").alias("n"))) as counts:
        estimated_tokens = sampling_factor * (counts.agg(F.sum("n")).first()[0] or 0)
        frequent_words = (
            counts.orderBy(F.desc("n"), "hash").limit(SHORT_CODES).toArrow()["hash"]
        )
    return pd.Index(frequent_words.to_numpy()), max(
        MIN_SHARDS, estimated_tokens // shard_tokens
    )


@dataclass(frozen=True)
class _Sampler:
    """Gibbs sampling steps run on bigram shards and word shards during training."""

    exchange: Exchange
    prior: Prior
    seed: int

    def count(self, block_id: int, block: _Block, _: pa.Array) -> Iterator[Parcel]:
        keys = _hash_bigrams(*block.dishes)
        counts = np.bincount(block.dish_of)
        return self.exchange.send("dishes", block_id, keys, *block.dishes, counts)

    def open_shard(self, shard: int, inbox: Inbox) -> Iterator[Parcel]:
        """Aggregate bigram counts and report each bigram's first table, which always exists."""
        codes, contexts, words, counts = _aggregate_bigram_counts(inbox["dishes"])
        yield Parcel.of(
            shard, "dishes", shard, delta_encode(codes[contexts]), codes[words], counts
        )
        first_tables = [
            np.bincount(indices, minlength=len(codes)) for indices in (contexts, words)
        ]
        yield from self._send_home(
            shard, codes, _sum_by_index(words, counts, len(codes)), *first_tables
        )
        is_repeated = counts > 1
        used_indices, inverse = np.unique(
            (contexts[is_repeated], words[is_repeated]), return_inverse=True
        )
        contexts, words = inverse.reshape(2, -1)
        arrays = (
            delta_encode(codes[used_indices]),
            delta_encode(contexts),
            words,
            counts[is_repeated],
        )
        yield Parcel.of(shard, "shared dishes", shard, *arrays)

    def open_home(self, word_shard: int, inbox: Inbox) -> Iterator[Parcel]:
        """Aggregate each word's frequency and its numbers of distinct successors and contexts."""
        codes, *partial_counts = Mail.of(inbox["tallies"], 4).as_sent()
        codes, indices = np.unique(codes, return_inverse=True)
        totals = [
            _sum_by_index(indices, counts, len(codes)) for counts in partial_counts
        ]
        yield Parcel.of(word_shard, "words", word_shard, delta_encode(codes), *totals)
        yield self._share_of(
            Parent(totals[0].sum(), len(codes), tables=len(codes)), word_shard
        )
        yield from inbox["shared dishes"]

    def reseat(
        self, sweep: int, parent: Parent, shard: int, inbox: Inbox
    ) -> Iterator[Parcel]:
        """Resample table counts for repeated bigrams, initializing them from a power law."""
        for message in inbox["shared dishes"]:
            codes, contexts, words, counts = message.arrays()
            codes, contexts = codes.cumsum(), contexts.cumsum()
            if inbox["weights"]:
                encoded_weights = self.exchange.gather(codes, inbox["weights"])
                new_table_factors, word_weights = (
                    encoded_weights.astype(np.int32).view(np.float32).astype(np.float64)
                )
                weights = (
                    new_table_factors[contexts]
                    * word_weights[words]
                    / parent.popularity
                )
                rng = np.random.default_rng((self.seed, sweep, shard, 0))
                extra_tables = (
                    sample_table_counts(counts, weights, self.prior.discount, rng) - 1
                )
            else:
                extra_tables = np.rint(counts**self.prior.discount).astype(np.int64) - 1
            yield Parcel.of(shard, "dish tables", sweep, extra_tables)
            partial_counts = (
                _sum_by_index(indices, extra_tables, len(codes))
                for indices in (contexts, words)
            )
            yield from self._send_home(shard, codes, *partial_counts)

    def reweigh(
        self, sweep: int, parent: Parent, word_shard: int, inbox: Inbox
    ) -> Iterator[Parcel]:
        """Sum each word's table counts, then resample its parent tables and its two weights."""
        prior = self.prior
        rng = np.random.default_rng((self.seed, sweep, word_shard, 1))
        codes, word_counts, tables, parent_customers = _load_shard_arrays(
            inbox["words"], 4
        )
        partial_counts = Mail.of(inbox["tallies"], 3)
        received_codes, context_tables, word_tables = partial_counts.as_sent()
        indices = pd.Index(codes).get_indexer(received_codes)
        tables += _sum_by_index(indices, context_tables, len(codes))
        parent_customers += _sum_by_index(indices, word_tables, len(codes))
        shared_rng = np.random.default_rng((self.seed, sweep))
        parent_factor = sample_new_table_factor(
            parent.tables, prior.parent_discount, prior.parent_strength, shared_rng
        )
        base_weights = np.full(len(codes), parent_factor / (parent.words + 1))
        parent_tables = sample_table_counts(
            parent_customers, base_weights, prior.parent_discount, rng
        )
        yield Parcel.of(
            word_shard, "word tables", sweep, tables, parent_customers, parent_tables
        )
        yield from inbox["dish tables"]
        discounted_counts = parent_customers - prior.parent_discount * parent_tables
        word_weights = rng.gamma(discounted_counts + prior.parent_share(parent))
        new_table_factors = sample_new_table_factor(
            tables, prior.discount, prior.strength, rng
        )
        encoded_weights = np.array((new_table_factors, word_weights), np.float32).view(
            np.int32
        )
        yield from self.exchange.reply(
            "weights", partial_counts, *encoded_weights.take(indices, axis=1)
        )
        totals = (
            word_counts.sum(),
            len(codes),
            parent_customers.sum(),
            parent_tables.sum(),
            word_weights.sum(),
        )
        yield self._share_of(Parent(*totals), word_shard)

    def _send_home(
        self, shard: int, codes: np.ndarray, *partial_counts: np.ndarray
    ) -> Iterator[Parcel]:
        return self.exchange.send("tallies", shard, codes, codes, *partial_counts)

    @staticmethod
    def _share_of(parent: Parent, word_shard: int) -> Parcel:
        return Parcel(
            word_shard, "parent", word_shard, json.dumps([*map(float, parent)]).encode()
        )


def _aggregate_parent(messages: DataFrame) -> Parent:
    """Sum the word shards' partial totals, using decimals so the result is order-independent."""
    partial_totals = F.from_json(F.col("body").cast("string"), "array<decimal(28,9)>")
    sums = (
        F.sum(partial_totals[field]).cast("double")
        for field in range(len(Parent._fields))
    )
    return Parent(
        *_filter_by_kind(messages, "parent").agg(*map(F.zeroifnull, sums)).first()
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores texts by querying the shards once per distinct bigram and word in each block."""

    exchange: Exchange
    prior: Prior
    parents: list[Parent]

    def ask(self, block_id: int, block: _Block, doc_ids: pa.Array) -> Iterator[Parcel]:
        send = self.exchange.send
        yield from send(
            "dish query", block_id, _hash_bigrams(*block.dishes), *block.dishes
        )
        yield from send("word query", block_id, block.words, block.words)
        id_arrays = doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(
            zero_copy_only=False
        )
        yield Parcel.of(
            block_id,
            "block",
            block_id,
            delta_encode(block.words),
            block.tokens,
            *id_arrays,
        )

    def answer(self, _: int, inbox: Inbox) -> Iterator[Parcel]:
        """Look up bigram and word statistics, returning zeros for those unseen in training."""
        yield from self._dish_facts(inbox)
        yield from self._word_facts(inbox)

    def _dish_facts(self, inbox: Inbox) -> Iterator[Parcel]:
        queries = Mail.of(inbox["dish query"], 2)
        query_keys = _hash_bigrams(*queries.as_sent())
        queries = queries._replace(columns=())
        contexts, words, counts = _load_shard_arrays(inbox["dishes"], 3)
        stored_keys, counts = _hash_bigrams(contexts, words), counts.copy()
        del contexts, words
        indices = pd.Index(stored_keys).get_indexer(query_keys)
        extra_tables = np.zeros_like(counts)
        extra_tables[counts > 1] = sum(
            message.arrays()[0] for message in inbox["dish tables"]
        )
        stats = (np.append(values, 0)[indices] for values in (counts, extra_tables))
        return self.exchange.reply("dish facts", queries, *stats)

    def _word_facts(self, inbox: Inbox) -> Iterator[Parcel]:
        codes, counts, _, _ = _load_shard_arrays(inbox["words"], 4)
        stats = np.zeros((1 + 3 * len(self.parents), len(codes) + 1), np.int64)
        stats[:, :-1] = [
            counts,
            *(row for message in inbox["word tables"] for row in message.arrays()),
        ]
        queries = Mail.of(inbox["word query"], 1)
        indices = pd.Index(codes).get_indexer(*queries.as_sent())
        return self.exchange.reply("word facts", queries, *stats.take(indices, axis=1))

    def add_up(self, inbox: Inbox) -> pa.Table:
        prior, corpus = self.prior, self.parents[0]
        word_deltas, tokens, doc_ids, is_null = inbox["block"][0].arrays()
        block = _Block(word_deltas.cumsum(), tokens)
        bigram_counts, extra_tables = self.exchange.gather(
            _hash_bigrams(*block.dishes), inbox["dish facts"]
        )
        word_stats = self.exchange.gather(block.words, inbox["word facts"])
        word_counts = word_stats[0]
        samples = word_stats[1:].reshape(len(self.parents), 3, -1)
        mean_tables = (bigram_counts > 0) + extra_tables / len(samples)
        mass = (bigram_counts - prior.discount * mean_tables)[block.dish_of]
        for parent, (tables, parent_customers, parent_tables) in zip(
            self.parents, samples
        ):
            discounted_counts = parent_customers - prior.parent_discount * parent_tables
            parent_normalizer = prior.parent_strength + parent.customers
            parent_probability = (
                discounted_counts + prior.parent_share(parent)
            ) / parent_normalizer
            backoff_mass = (prior.strength + prior.discount * tables) / len(samples)
            mass += backoff_mass[block.contexts] * parent_probability[tokens]
        probability = mass / (prior.strength + word_counts)[block.contexts]
        baseline_normalizer = corpus.tokens + BASELINE_PSEUDOCOUNT * (corpus.words + 1)
        baseline = np.log10((word_counts + BASELINE_PSEUDOCOUNT) / baseline_normalizer)
        bounds = np.append(0, np.flatnonzero(block.words[tokens] == BOUNDARY_TOKEN) + 1)
        return pa.table(
            {
                "doc_id": pa.array(doc_ids, mask=is_null > 0),
                "n_tokens": np.diff(bounds),
                "n_known": segment_sums(word_counts[tokens] > 0, bounds),
                "base_score": segment_sums(baseline[tokens], bounds),
                "score": segment_sums(np.log10(probability), bounds),
            }
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A trained model. Its counts are stored in shared scratch space until the application ends."""

    seating: DataFrame
    common: Broadcast
    scorer: _Scorer

    @property
    def train_tokens(self) -> int:
        return int(self.scorer.parents[0].tokens)

    def score(self, docs: DataFrame, bytes_per_shard: int = 32 << 20) -> DataFrame:
        """Return one row per document with its `score` (log10 probability) and `perplexity`.

        Also includes `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and `base_score`,
        the log10 probability under an additively smoothed unigram model. Tokens are the
        ASCII-lowercased words plus an end-of-text token, the only token in a null or empty text.
        Rows with null or duplicate ids each produce an output row. Empty input produces empty
        output.

        Each shard serves lookups for about `bytes_per_shard` of text. When a small model scores a
        large corpus, its shards are replicated as needed, which does not affect the scores.
        """
        (total_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
        num_replicas = (
            total_bytes // (self.scorer.exchange.shards * bytes_per_shard) + 1
        )
        exchange = replace(self.scorer.exchange, copies=num_replicas)
        scorer = replace(self.scorer, exchange=exchange)

        def score_block(block: pa.Table, stats: pa.Table) -> pa.Table:
            return scorer.add_up(build_inbox(block) | build_inbox(stats))

        replica_ids = F.sequence(
            "to", F.lit(num_replicas * exchange.shards - 1), F.lit(exchange.shards)
        )
        replicated_state = self.seating.withColumn("to", F.explode(replica_ids))
        messages = (
            _map_document_blocks(docs, self.common, scorer.ask)
            .union(replicated_state)
            .repartition("to")
        )
        # Filters can't be pushed down past a generator, so both branches reuse this shuffle.
        messages = messages.withColumn("kind", evaluate_once(F.col("kind")))
        lookup_input = exchange.relayed(
            messages.filter(F.col("kind") != "block"), "dish query", "word query"
        )
        responses = exchange.relayed(
            apply_per_shard(lookup_input, scorer.answer), "dish facts", "word facts"
        )
        blocks = _filter_by_kind(messages, "block").groupBy("to")
        scores = blocks.cogroup(responses.groupBy("to")).applyInArrow(
            score_block, SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def train_language_model(
    docs: DataFrame,
    prior: Prior = Prior(),
    burn_in: int = 4,
    samples: int = 3,
    shard_tokens: int = 2_000_000,
    seed: int = 0,
    fan_out: int = 1024,
) -> PitmanYorModel:
    """Train on every token in `docs`, retaining `samples` Gibbs samples after `burn_in` sweeps.

    Each task needs about `60 * shard_tokens` bytes. Each step takes one shuffle for up to `fan_out`
    shards, two for up to `fan_out**2`, and so on; `fan_out` does not affect the resulting model.

    Duplicate texts are counted each time. A model trained on no documents has only the unknown word
    and assigns probability 1 to every text. Training is deterministic for a given seed, regardless
    of partitioning.
    """
    if burn_in < 1 or samples < 1:
        raise ValueError("at least one sweep of burn-in and one sample are needed")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    spark = docs.sparkSession
    prepare_workers(spark)
    with shuffles_released(spark), ExitStack() as stack:
        frequent_words, num_shards = _plan_vocabulary_and_shards(docs, shard_tokens)
        frequent_words, exchange = spark.sparkContext.broadcast(
            frequent_words
        ), Exchange(num_shards, fan_out)
        sampler = _Sampler(exchange, prior, seed)
        block_counts = exchange.relayed(
            _map_document_blocks(docs, frequent_words, sampler.count), "dishes"
        )
        bigram_state = stack.enter_context(
            staged(apply_per_shard(block_counts, sampler.open_shard))
        )
        partial_counts = exchange.relayed(
            _filter_by_kind(bigram_state, "tallies", "shared dishes"), "tallies"
        )
        initial_state = current_state = stack.enter_context(
            staged(apply_per_shard(partial_counts, sampler.open_home))
        )
        model_parts = [
            _filter_by_kind(bigram_state, "dishes"),
            _filter_by_kind(initial_state, "words"),
        ]
        parents = [_aggregate_parent(initial_state)]
        for sweep in range(burn_in + samples):
            weights = exchange.relayed(
                _filter_by_kind(current_state, "weights"), "weights"
            )
            bigram_shard_input = _filter_by_kind(initial_state, "shared dishes").union(
                weights
            )
            table_counts = apply_per_shard(
                bigram_shard_input, partial(sampler.reseat, sweep, parents[-1])
            )
            word_shard_input = exchange.relayed(table_counts, "tallies").union(
                _filter_by_kind(initial_state, "words")
            )
            next_state = apply_per_shard(
                word_shard_input, partial(sampler.reweigh, sweep, parents[-1])
            )
            current_state = stack.enter_context(staged(next_state))
            parents.append(_aggregate_parent(current_state))
            if sweep >= burn_in:
                model_parts.append(
                    _filter_by_kind(current_state, "dish tables", "word tables")
                )
        model_state = stage(reduce(DataFrame.union, model_parts))
    return PitmanYorModel(
        model_state, frequent_words, _Scorer(exchange, prior, parents[-samples:])
    )
