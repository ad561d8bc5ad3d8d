"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020) with a model trained on the corpus.

Each token is masked in turn and predicted from its left and right context, and a document's score is the sum of these
conditional log-probabilities. Text is tokenized on ASCII whitespace. The most frequent tokens get their own network
symbols. Every other token is assigned to a class by suffix and capitalisation, and has the probability
P(class | context) x P(token | class) (Brown et al., 1992). The second factor comes from the token's own count, which
is stored for every token in the corpus. Each class reserves probability mass for unseen tokens (Witten and Bell, 1991),
which a byte bigram model distributes among them, so every token gets a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    expr,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from auditweir.llm import ragged
from auditweir.llm.frames import (
    with_computed_columns,
    compute_columns,
    iter_bounded_batches,
    alias_passthrough_columns,
    share,
    sum_vectors,
    restore_passthrough_columns,
    sanitized_text,
)
from auditweir.llm.texts import TokenizedTexts, byte_view, hash_strings, tokenize_words
from auditweir.llm.window_network import Architecture, Weights, WindowNetwork
from auditweir.plans.joins import get_broadcast_limit, salted_join
from auditweir.plans.scratch import materialize

# One in this many symbols represents a suffix class rather than a token.
SUFFIX_SHARE = 4
BYTE_PAIRS = 256 * 256
COUNT_CHUNK_BYTES = 4 << 20
# Initial and maximum batch size per task. Ramping up gives even small inputs many gradient steps.
BATCH_SIZES = (256, 4096)
BATCH_GROWTH = 16
LEARNING_RATE = 0.01
SCORING_BATCH_SIZE = 2000
# Averaging many short training runs makes no more progress than one of them, so small partitions are coalesced.
MIN_TOKENS_PER_TASK = 1_000_000
# Each worker deserializes its own copy of the common tokens, so cap them at 1 / COMMON_SHARE of the broadcast limit.
COMMON_SHARE = 8
ENTRY_OVERHEAD_BYTES = 12

_SCORES_SCHEMA = "n_tokens long, log_likelihood double"
_PARTIAL_SCORES_SCHEMA = (
    f"{_SCORES_SCHEMA}, pending array<struct<token:string,times:long,if_unseen:double>>"
)


@dataclass(frozen=True)
class SymbolTable:
    """The network's symbols, in order: the text boundary, the `frequent` tokens, and suffix classes for the rest."""

    frequent: pa.Array
    size: int

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
        is_capitalised = pc.utf8_is_upper(
            pc.utf8_slice_codeunits(tokens, 0, 1)
        ).to_numpy(zero_copy_only=False)
        class_hashes = (
            hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
            + is_capitalised
        )
        class_ids = (
            self.size
            - 1
            - (class_hashes % (self.size // SUFFIX_SHARE)).astype(np.int64)
        )
        frequent_indices = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_indices >= 0, frequent_indices + 1, class_ids).astype(
            np.min_scalar_type(self.size)
        )


@dataclass(frozen=True)
class Vocabulary:
    """Corpus token counts, plus the number of `occurrences` and `distinct` tokens per symbol.

    The `common` tokens are broadcast to tasks. Any others stay in the `rare` DataFrame, which is never collected.
    This split does not affect scores.
    """

    occurrences: np.ndarray
    distinct: np.ndarray
    common: pa.Table
    rare: DataFrame | None

    def common_counts(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or zero if it is not in `common`. The input tokens must be distinct."""
        indices = pc.index_in(self.common["token"], tokens)
        counts = np.zeros(len(tokens))
        counts[indices.drop_null().to_numpy()] = (
            self.common["count"].filter(indices.is_valid()).to_numpy()
        )
        return counts


@dataclass(frozen=True)
class MaskedModel:
    """A model's symbol table, network weights, vocabulary and byte bigram log-probabilities (`spelling`)."""

    architecture: Architecture
    symbols: SymbolTable
    spelling: np.ndarray
    weights: np.ndarray
    vocabulary: Vocabulary | None = None


def fit_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    syncs: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Build the vocabulary and train the model on every token of every document.

    Each epoch hashes the documents into `syncs` shards. For each shard, all tasks start from the same weights and train
    on their own partition, and their updates are averaged, weighted by token count. Only the average is collected, so
    failed tasks are safe to retry. The weights vary slightly with how the corpus is partitioned.
    """
    texts_df = docs.select(sanitized_text())
    counts_df = texts_df.mapInArrow(_count_tokens, "token string, count long")
    counts_df = materialize(
        counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_symbols = architecture.symbols
    frequent = counts_df.orderBy(desc("count"), "token").take(
        n_symbols - 1 - n_symbols // SUFFIX_SHARE
    )
    symbols = SymbolTable(
        pa.array([row["token"] for row in frequent], pa.string()), n_symbols
    )
    symbol_counts, distinct_counts, pair_counts = _count_symbols_and_byte_pairs(
        counts_df, symbols
    )
    pair_counts = pair_counts.reshape(256, 256) + 0.1
    pair_log_probs = np.log(
        pair_counts / pair_counts.sum(axis=1, keepdims=True)
    ).ravel()
    model = MaskedModel(
        architecture,
        symbols,
        pair_log_probs,
        Weights.initial(architecture, symbol_counts, seed).flat,
    )
    n_partitions = max(int(symbol_counts.sum()) // MIN_TOKENS_PER_TASK, 1)
    for step, (epoch, shard) in enumerate(np.ndindex(epochs, syncs)):
        shard_df = texts_df.filter(
            pmod(xxhash64(lit(seed + epoch), "text"), lit(syncs)) == shard
        )
        model = _train(
            shard_df.coalesce(n_partitions),
            model,
            LEARNING_RATE * (1 - step / (epochs * syncs)),
            seed + step,
        )
    return replace(
        model,
        vocabulary=Vocabulary(
            symbol_counts, distinct_counts, *_split_common_and_rare(counts_df)
        ),
    )


def score_documents(
    docs: DataFrame, model: MaskedModel, keep_text: bool = True
) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` (the sum over all tokens, in nats) and `pseudo_perplexity`.

    Null, empty or blank text has no tokens, a log-likelihood of zero and a null perplexity. Context windows never cross
    document boundaries, so identical texts and duplicate rows get the same score, up to rounding. Other columns pass
    through unless an output column has the same name. If the vocabulary is too large to broadcast, those columns are
    materialized and shuffled once. Set `keep_text=False` to drop `text` and keep it out of that shuffle.
    """
    rare_df = model.vocabulary.rare
    passthrough_df = docs if keep_text else docs.drop("text")
    get_model = share(
        docs.sparkSession,
        replace(model, vocabulary=replace(model.vocabulary, rare=None)),
    )
    if rare_df is None:
        scored_df = with_computed_columns(
            docs, lambda texts: score_batch(texts, get_model()), _SCORES_SCHEMA
        )
        scored_df = scored_df if keep_text else scored_df.drop("text")
    else:
        partial_scores = compute_columns(
            lambda texts: _compute_partial_scores(texts, get_model()),
            _PARTIAL_SCORES_SCHEMA,
            "text",
        )
        df = alias_passthrough_columns(docs, text=sanitized_text())
        passthrough_aliases = [
            alias
            for alias, name in zip(df.columns, docs.columns)
            if name in passthrough_df.columns
        ]
        df = (
            df.select(*passthrough_aliases, "text")
            .toDF(*alias_passthrough_columns(passthrough_df).columns, "text")
            .select("*", partial_scores)
            .drop("text")
        )
        scored_df = restore_passthrough_columns(
            _add_rare_token_scores(df, rare_df),
            passthrough_df,
            ["n_tokens", "log_likelihood"],
        )
    # Cap the mean negative log-likelihood, since a single very long token can make exp() overflow a double.
    mean_nll = when(
        col("n_tokens") > 0, least(expr("-log_likelihood / n_tokens"), lit(700))
    )
    return scored_df.drop("pseudo_perplexity").withColumn(
        "pseudo_perplexity", exp(mean_nll)
    )


def score_batch(texts: pa.Array, model: MaskedModel) -> list[np.ndarray]:
    """Return each text's token count and log-likelihood. The model's entire vocabulary must be in memory."""
    if model.vocabulary.rare is not None:
        raise ValueError(
            "part of this vocabulary is in a table, which only score_documents can read"
        )
    tokens = tokenize_words(texts)
    scores, is_pending, unseen_log_counts = _score_common_tokens(tokens, model)
    return [tokens.counts, scores + tokens.totals(is_pending * unseen_log_counts)]


def _compute_partial_scores(texts: pa.Array, model: MaskedModel) -> list:
    """Return each text's token count, partial score and the distinct tokens whose log-counts are still pending."""
    tokens = tokenize_words(texts)
    scores, is_pending, unseen_log_counts = _score_common_tokens(tokens, model)
    stride = max(len(tokens.distinct), 1)
    text_token_keys = ragged.segment_ids(tokens.counts) * stride + tokens.ids
    pending_keys, counts = np.unique(
        text_token_keys[is_pending[tokens.ids]], return_counts=True
    )
    text_ids, token_ids = np.divmod(pending_keys, stride)
    fields = {
        "token": tokens.distinct.take(token_ids),
        "times": counts,
        "if_unseen": unseen_log_counts[token_ids],
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        tokens.counts,
        scores,
        pa.ListArray.from_arrays(
            np.searchsorted(text_ids, range(len(texts) + 1)), entries
        ),
    ]


def _add_rare_token_scores(partial_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Join each row's `pending` tokens to `rare_df` and add their log-counts to `log_likelihood`."""
    keyed_df = materialize(partial_df.withColumn("row", monotonically_increasing_id()))
    pending_df = salted_join(
        keyed_df.select("row", inline("pending")), rare_df, ["token"], "left"
    )
    rare_scores_df = pending_df.groupBy("row").agg(
        expr("sum(times * coalesce(ln(count), if_unseen)) AS rest")
    )
    joined_df = keyed_df.drop("pending").join(rare_scores_df, "row", "left")
    return joined_df.withColumn(
        "log_likelihood", expr("log_likelihood + zeroifnull(rest)")
    )


def _score_common_tokens(
    tokens: TokenizedTexts, model: MaskedModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's score, excluding the log-counts of suffix-class tokens that are not in `common`.

    Also return, per distinct token, whether its log-count is pending and the fallback log-count to use if it is unseen.
    """
    vocabulary = model.vocabulary
    symbol_ids = model.symbols.of(tokens.distinct)
    counts = vocabulary.common_counts(tokens.distinct)
    in_class = symbol_ids > len(model.symbols.frequent)
    reserved_counts = vocabulary.distinct + 1
    is_pending = in_class & (counts == 0)
    in_class_log_probs = (
        np.log(
            np.maximum(counts, 1)
            / (vocabulary.occurrences + reserved_counts)[symbol_ids]
        )
        * in_class
    )
    pairs, offsets = _byte_pairs(tokens.distinct.filter(is_pending))
    unseen_log_counts = np.zeros(len(symbol_ids))
    unseen_log_counts[is_pending] = np.log(reserved_counts)[
        symbol_ids[is_pending]
    ] + ragged.segment_sum(model.spelling[pairs], offsets)
    return (
        _score_symbols(tokens, symbol_ids, model) + tokens.totals(in_class_log_probs),
        is_pending,
        unseen_log_counts,
    )


def _score_symbols(
    tokens: TokenizedTexts, symbol_ids: np.ndarray, model: MaskedModel
) -> np.ndarray:
    targets = symbol_ids[tokens.ids]
    windows = model.architecture.windows(targets, tokens.offsets)
    network = WindowNetwork(model.architecture, model.weights)
    log_probs = np.zeros(len(targets))
    # Sort tokens by symbol so that each batch needs only one or two output groups.
    order = np.argsort(targets, kind="stable")
    for start in range(0, len(targets), SCORING_BATCH_SIZE):
        batch = order[start : start + SCORING_BATCH_SIZE]
        log_probs[batch] = network.log_probabilities(
            windows.take(batch, axis=0), targets[batch]
        )
    return ragged.segment_sum(log_probs, tokens.offsets)


def _split_common_and_rare(counts_df: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Split tokens at the lowest power-of-two count threshold that keeps the common set small enough to broadcast."""
    size_bytes = F.sum(octet_length("token") + ENTRY_OVERHEAD_BYTES)
    log2_bucket = length(F.bin("count"))
    remaining_bytes = get_broadcast_limit(counts_df.sparkSession) // COMMON_SHARE
    for bucket, bucket_bytes in sorted(
        counts_df.groupBy(log2_bucket).agg(size_bytes).collect(), reverse=True
    ):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return counts_df.filter(
                log2_bucket > bucket
            ).toArrow().combine_chunks(), counts_df.filter(log2_bucket <= bucket)
    return counts_df.toArrow().combine_chunks(), None


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, COUNT_CHUNK_BYTES):
        tokens = tokenize_words(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.ids)}
        )


def _count_symbols_and_byte_pairs(
    counts_df: DataFrame, symbols: SymbolTable
) -> list[np.ndarray]:
    """Count occurrences and distinct tokens per symbol, and byte bigrams across suffix-class tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        (symbol_counts, distinct_counts), pair_counts = np.zeros(
            (2, symbols.size)
        ), np.zeros(BYTE_PAIRS)
        for batch in iter_bounded_batches(batches):
            symbol_ids = symbols.of(batch["text"])
            token_counts = batch["count"].to_numpy()
            pairs, offsets = _byte_pairs(batch["text"])
            symbol_counts += np.bincount(symbol_ids, token_counts, symbols.size)
            distinct_counts += np.bincount(symbol_ids, minlength=symbols.size)
            in_class_counts = token_counts * (symbol_ids > len(symbols.frequent))
            pair_counts += np.bincount(
                pairs, np.repeat(in_class_counts, np.diff(offsets)), BYTE_PAIRS
            )
        return np.concatenate((symbol_counts, distinct_counts, pair_counts))

    totals = sum_vectors(
        counts_df.toDF("text", "count"), count_partition, 2 * symbols.size + BYTE_PAIRS
    )
    return np.split(totals, [symbols.size, 2 * symbols.size])


def _byte_pairs(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each token, padded with a space on both sides, as a ragged array."""
    data, offsets = byte_view(tokens)
    padded = np.insert(data, offsets, ord(" ")).astype(np.intp)
    return padded[:-1] << 8 | padded[1:], offsets + np.arange(len(offsets))


def _train(
    texts_df: DataFrame, model: MaskedModel, learning_rate: float, seed: int
) -> MaskedModel:
    get_model = share(texts_df.sparkSession, model)
    totals = sum_vectors(
        texts_df,
        lambda batches: _train_partition(batches, get_model(), learning_rate, seed),
        len(model.weights) + 1,
    )
    return replace(
        model,
        weights=(model.weights + totals[:-1] / max(totals[-1], 1)).astype(np.float32),
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    model: MaskedModel,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on one partition and return the weight delta scaled by the token count, with that count appended."""
    network = WindowNetwork(model.architecture, model.weights)
    rng = np.random.default_rng(seed)
    n_tokens, batch_size = 0, BATCH_SIZES[0]
    for batch in iter_bounded_batches(batches):
        tokens = tokenize_words(batch["text"])
        targets = model.symbols.of(tokens.distinct)[tokens.ids]
        windows = model.architecture.windows(targets, tokens.offsets)
        remaining = rng.permutation(len(targets))
        while len(remaining):
            minibatch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            network.learn(
                windows.take(minibatch, axis=0),
                targets[minibatch],
                learning_rate * len(minibatch) / batch_size,
            )
            batch_size = min(batch_size + BATCH_GROWTH, BATCH_SIZES[1])
        n_tokens += len(targets)
    return np.append((network.weights.flat - model.weights) * n_tokens, n_tokens)
