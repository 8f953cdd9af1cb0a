"""Document scoring with a neural language model trained on the corpus itself.

A full softmax over millions of words is too expensive, so the model uses a class-based softmax:

    P(word | context) = P(class | context) * P(word | class)

The most frequent words each get their own class, and the rest are hashed by prefix into spelling
classes. A log-bilinear network predicts the class. Within a class, probabilities come from corpus
counts with add-one smoothing, with one extra count reserved for all out-of-vocabulary words.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end
token. Words are identified by their 64-bit hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewpulse.llm.batches import (
    Batches,
    coalesce_batches,
    select_id_and_text,
    broadcast_model,
    split_batches,
)
from reviewpulse.llm.log_bilinear import LogBilinear, NCETrainer
from reviewpulse.llm.ragged import RaggedArray
from reviewpulse.llm.staging import stage
from reviewpulse.llm.words import hash_strings, lookup, split_words

WORD_CLASSES = 256
SPELLING_CLASSES = 256
# Words with a relative frequency of at least 1/N are broadcast, which caps their number at N.
MAX_BROADCAST_WORDS = 2**21

_SPELLING_CLASS_CHARS = 2
_WORD_COUNT_BATCH_BYTES = 16 * 2**20
# Documents are hashed into 16 folds. Short early rounds keep the per-task models from diverging.
_ROUND_BOUNDARIES = (0, 1, 4, 16)


@dataclass(frozen=True)
class BroadcastVocabulary:
    """The vocabulary subset sent to tasks: sorted ``words``, their ``counts``, and the classes."""

    words: np.ndarray
    counts: np.ndarray
    class_words: np.ndarray
    class_shares: np.ndarray

    def classes(self, words: np.ndarray, spelling_classes: np.ndarray) -> np.ndarray:
        class_idx = lookup(self.class_words, words)
        return np.where(
            class_idx < 0, spelling_classes, SPELLING_CLASSES + class_idx
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` has the count ``n`` per ``word`` and stays distributed."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    common: BroadcastVocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    context_size: int = 4,
    embedding_dim: int = 16,
    epochs: int = 1,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Build the vocabulary from all rows and train on every token once per epoch.

    In each round, every task trains a replica of the network on its partition, and the parameters
    are averaged, weighted by token count. The parameters therefore depend on how ``docs`` is
    partitioned; the word counts do not. Duplicate rows are counted each time. With empty input,
    every token is out of vocabulary.
    """
    texts = select_id_and_text(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, spelling long, n long"
    )
    vocabulary = stage(
        partial_counts.groupBy("word", "spelling").agg(F.sum("n").alias("n"))
    )
    totals = np.zeros((SPELLING_CLASSES, 2), np.int64)
    for spelling_class, *sums in (
        vocabulary.groupBy("spelling").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[spelling_class] = sums
    n_tokens, n_words = totals.sum(axis=0).tolist()
    frequent_words = vocabulary.where(
        F.col("n") >= math.ceil(n_tokens / max_broadcast_words)
    )
    common_vocab = _build_broadcast_vocabulary(
        frequent_words.toArrow().sort_by("word"), totals.sum(axis=1) + 1
    )
    class_priors = common_vocab.class_shares / common_vocab.class_shares.sum()
    network = LogBilinear.untrained(class_priors, context_size, embedding_dim)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_ROUND_BOUNDARIES[-1]))
    for start, stop in list(pairwise(_ROUND_BOUNDARIES)) * epochs:
        network = _train_round(
            texts.where(fold.between(start, stop - 1)), common_vocab, network
        )
    return LanguageModel(
        vocabulary.drop("spelling"), n_tokens, n_words, common_vocab, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of a
    unigram baseline with add-one smoothing. A null or blank text has only the end token. Duplicate
    rows and rows with a null id are scored normally. Empty input returns an empty DataFrame.

    Frequent words use a broadcast lookup. Only rare words are joined to the vocabulary, so the
    join has no hot keys and no text is shuffled.
    """
    get_vocab = broadcast_model(model.common)
    get_network = broadcast_model(model.network)

    def predict(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield _predict(batch, get_vocab(), get_network())

    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double,"
        " rare array<long>"
    )
    predictions = select_id_and_text(docs).mapInArrow(predict, schema)
    partial_scores = stage(
        predictions.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row_no", F.explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
    log_total = math.log10(model.n_tokens + model.n_words + 1)
    return partial_scores.join(rare_scores, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded tokens, plus each distinct word's hash and spelling class."""
    words = split_words(pc.ascii_lower(texts))
    with_end_token = pa.concat_arrays([words.distinct, pa.array([""])])
    prefixes = pc.utf8_slice_codeunits(
        with_end_token, 0, _SPELLING_CLASS_CHARS
    ).dictionary_encode()
    classes = (hash_strings(prefixes.dictionary) % np.uint64(SPELLING_CLASSES)).view(
        np.int64
    )
    tokens = words.codes.appended(len(words.distinct))
    return (
        tokens,
        hash_strings(with_end_token).view(np.int64),
        classes[prefixes.indices.to_numpy()],
    )


def _count_words(batches: Batches) -> Batches:
    for table in coalesce_batches(batches, "text", _WORD_COUNT_BATCH_BYTES):
        chunk_counts = [
            pa.table(
                {
                    "word": words,
                    "spelling": spelling_classes,
                    "n": np.bincount(tokens.values),
                }
            )
            for tokens, words, spelling_classes in map(_tokenize, table["text"].chunks)
        ]
        by_word = pa.concat_tables(chunk_counts).group_by(
            ["word", "spelling"], use_threads=False
        )
        yield from by_word.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _build_broadcast_vocabulary(
    frequent_words: pa.Table, spelling_counts: np.ndarray
) -> BroadcastVocabulary:
    """Give the top words their own classes, moving their counts out of the spelling classes."""
    words, spelling_classes, counts = (
        frequent_words[name].to_numpy() for name in ("word", "spelling", "n")
    )
    top_idx = np.sort(np.argsort(-counts, kind="stable")[:WORD_CLASSES])
    class_counts = np.append(spelling_counts, counts[top_idx] + 1)
    np.subtract.at(class_counts, spelling_classes[top_idx], counts[top_idx] + 1)
    return BroadcastVocabulary(words, counts, words[top_idx], class_counts)


def _train_round(
    texts: DataFrame, common_vocab: BroadcastVocabulary, network: LogBilinear
) -> LogBilinear:
    get_vocab = broadcast_model(common_vocab)
    get_network = broadcast_model(network)
    class_priors = common_vocab.class_shares / common_vocab.class_shares.sum()

    def train_partition(batches: Batches) -> Batches:
        trainer = NCETrainer(
            get_network(), class_priors, seed=TaskContext.get().partitionId()
        )
        for batch in split_batches(batches):
            tokens, words, spelling_classes = _tokenize(batch["text"])
            trainer.learn(
                tokens.holding(
                    get_vocab().classes(words, spelling_classes)[tokens.values]
                )
            )
        if trainer.n_targets:
            yield pa.record_batch(
                {"weight": [trainer.n_targets], "values": [trainer.parameters]}
            )

    replicas = texts.select("text").mapInArrow(
        train_partition, "weight long, values array<float>"
    )
    weighted_mean = (
        F.sum(F.col("weight") * F.col("col").cast("double")) / F.sum("weight")
    ).cast("float")
    means = (
        replicas.select("weight", F.posexplode("values"))
        .groupBy("pos")
        .agg(weighted_mean.alias("mean"))
    )
    averaged_params = means.toArrow().sort_by("pos")["mean"].to_numpy()
    return network.holding(averaged_params) if len(averaged_params) else network


def _predict(
    batch: pa.RecordBatch, common_vocab: BroadcastVocabulary, network: LogBilinear
) -> pa.RecordBatch:
    """Compute each document's partial score, excluding the count terms of its ``rare`` words."""
    tokens, words, spelling_classes = _tokenize(batch["text"])
    classes = tokens.holding(
        common_vocab.classes(words, spelling_classes)[tokens.values]
    )
    log_classes = network.log_probabilities(network.contexts(classes), classes.values)
    log_classes -= np.log(common_vocab.class_shares)[classes.values]
    counts = np.append(common_vocab.counts, 0)[lookup(common_vocab.words, words)]
    rare_tokens = tokens.where((counts == 0)[tokens.values])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.sizes,
            "n_known": tokens.sizes - rare_tokens.sizes,
            "log_counts": tokens.holding(np.log10(counts + 1)[tokens.values]).sums(),
            "log_classes": tokens.holding(log_classes).sums() / math.log(10),
            "rare": rare_tokens.holding(words[rare_tokens.values]).to_arrow(),
        }
    )
