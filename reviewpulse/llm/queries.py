"""Each operator with production parameters, as a ``query(spark, data_dir)`` over Parquet tables.

``data_dir`` contains ``documents``, ``labels`` and ``embeddings``. Queries return digests instead
of large results such as token ids, so that two runs are easy to compare.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.llm.batches import configure_arrow_batch_size
from reviewpulse.llm.byte_pairs import BytePairTokenizer
from reviewpulse.llm.embedding_dedup import group_near_duplicate_vectors
from reviewpulse.llm.labelled import LabelledTexts, collect_labelled_sample
from reviewpulse.llm.language_model import fit_language_model, score_documents
from reviewpulse.llm.near_dedup import group_near_duplicates
from reviewpulse.llm.packing import chunk_documents, pack_pieces
from reviewpulse.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, quality_score
from reviewpulse.llm.ragged import RaggedArray
from reviewpulse.llm.rans import ids_crc32
from reviewpulse.llm.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_documents,
)
from reviewpulse.llm.sharding import make_shard_names, write_shards
from reviewpulse.llm.token_files import read_token_files, write_token_files
from reviewpulse.llm.toxicity import REJECT_THRESHOLD, assess_toxicity, fit_toxicity
from reviewpulse.llm.vocabularies import vocabulary_path
from reviewpulse.sources.datasets import Dataset
from reviewpulse.sources.files import escape_glob, repartition_for_parallelism
from reviewpulse.sources.scratch import create_scratch_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
STREAM_END_ID = 0
N_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, after configuring the Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(escape_glob(Dataset(spark, data_dir).path(table_name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def training_sample(spark: SparkSession, data_dir: str, label: str) -> LabelledTexts:
    """Collect labelled texts from the classifiers' training split (two thirds of the documents)."""
    labels = read_table(spark, data_dir, "labels").where(~_is_classifier_holdout())
    return collect_labelled_sample(
        read_table(spark, data_dir, "documents"), labels, label
    )


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit a training sequence."""
    return chunk_documents(
        docs, _load_bpe_tokenizer(), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )


def with_ids_crc32(df: DataFrame) -> DataFrame:
    """Add the checksum of each row's ``ids``."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(ids_crc32, RaggedArray.of_arrow(id_lists)), pa.int64())

    return df.withColumn("ids_crc32", F.arrow_udf(compute_checksums, "long")("ids"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its ids and of the decoded text."""
    model = SentencePieceModel.load(vocabulary_path(SENTENCEPIECE_MODEL))
    return encode_documents(read_documents(spark, data_dir), model).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(read_documents(spark, data_dir)).drop("n_rows")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_holdout = _fold_id(7) == 2
    model = fit_language_model(docs.where(~is_holdout))
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    model = fit_quality_model(training_sample(spark, data_dir, "quality"))
    score = quality_score("text", model).alias("score")
    return _select_predictions(
        read_documents(spark, data_dir).select("doc_id", score), MIN_QUALITY_SCORE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``offsets`` lists its toxic spans as ``start-stop``."""
    model = fit_toxicity(training_sample(spark, data_dir, "toxic"))
    assessment = assess_toxicity("text", model).alias("found")
    scored_df = read_documents(spark, data_dir).select("doc_id", assessment)
    spans = F.transform(
        "found.spans", lambda span: F.concat_ws("-", span["start"], span["stop"])
    )
    offsets = F.array_join(spans, " ").alias("offsets")
    return _select_predictions(
        scored_df.select("doc_id", "found.score", offsets), REJECT_THRESHOLD
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, computed within its label."""
    return group_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def lookup_table_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read back each document's slot and shard."""
    docs = read_table(spark, data_dir, "documents")
    path = create_scratch_folder(spark, "shards") / "rows"
    sharded_df = write_shards(docs, path, make_shard_names(N_SHARDS))
    return sharded_df.select(
        "doc_id", "slot", "shard", F.sha2("text", 256).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = with_ids_crc32(tokenize_and_chunk(read_documents(spark, data_dir)))
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each one's offset and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        _load_bpe_tokenizer(),
        STREAM_END_ID,
    )
    return with_ids_crc32(read_token_files(spark, path)).select(
        "doc_id",
        "start",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids_crc32",
    )


def _load_bpe_tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer.load(vocabulary_path(BYTE_PAIR_MODEL))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_classifier_holdout() -> Column:
    return _fold_id(3) == 1


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    is_holdout = _is_classifier_holdout().alias("held_out")
    return scored_df.select(
        "doc_id", is_holdout, "score", predicted, *scored_df.columns[2:]
    )
