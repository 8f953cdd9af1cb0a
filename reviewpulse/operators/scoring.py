"""Lexicon-based sentiment scoring."""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewpulse.functions.phrases import phrase_score, phrase_tokens
from reviewpulse.functions.sentiment import (
    SentimentRules,
    sentiment_label,
    sentiment_score,
)
from reviewpulse.functions.terms import term_counts, encode_term
from reviewpulse.functions.text import clean_text, tokens
from reviewpulse.operators.skew import broadcast_bytes, skew_safe_join
from reviewpulse.sources.files import arrow_uri
from reviewpulse.sources.scratch import create_scratch_folder

# About 600,000 typical entries, which add roughly 10 MB to the serialized tasks.
MAX_INLINE_BYTES = 32 * 2**20

_ENTRIES_PER_BUCKET = 3


class Scorer:
    """Scores any number of DataFrames with one lexicon of ``(token, kind, weight)`` rows.

    A lexicon up to ``max_shipped_bytes`` is inlined in the plan, so scoring is a plain projection:
    no shuffle, no row key, and no skew from duplicate texts. A larger lexicon is joined to the
    tokens. Streams cannot regroup exploded tokens, so they look them up in a Parquet copy
    instead. All three strategies give the same scores.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        rules: SentimentRules = SentimentRules(),
        max_shipped_bytes: int = MAX_INLINE_BYTES,
    ) -> None:
        self.rules = rules
        term = encode_term(F.col("kind"), F.col("weight"))
        self._entries = lexicon.select("token", term.alias("term")).dropna(
            subset="token"
        )
        n_entries, size_bytes = self._entries.agg(
            F.count("*"), broadcast_bytes(["token"])
        ).first()
        self._look_up = (
            _build_inline_lookup(self._entries, n_entries)
            if size_bytes <= max_shipped_bytes
            else None
        )

    def with_terms(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``terms``: the lexicon entry of each token in the array ``words``."""
        if self._look_up:
            return df.withColumn("terms", F.transform(words, self._look_up))
        if df.isStreaming:
            return df.withColumn("terms", _read_terms(words, self._entries))
        return _join_terms(df, words, self._entries)

    def score(
        self,
        df: DataFrame,
        text_col: str = "review_text_clean",
        prefix: str = "sentiment",
    ) -> DataFrame:
        """Add ``<prefix>_score`` and ``<prefix>_label`` for the cleaned text in ``text_col``."""
        return self._score_terms(
            self.with_terms(df, tokens(text_col)), text_col, prefix
        )

    def score_with_counts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Like ``score``, but first add the underlying ``n_tokens`` and ``n_valence`` counts."""
        counts_df = self.with_terms(df, tokens(text_col)).withColumns(
            term_counts(F.col("terms"))
        )
        return self._score_terms(counts_df, text_col, "sentiment")

    def clean_and_score(self, reviews: DataFrame) -> DataFrame:
        """Clean ``review_text`` into ``review_text_clean`` and add its score and label."""
        return self.score(
            reviews.withColumn("review_text_clean", clean_text("review_text"))
        )

    def score_with_phrases(
        self, df: DataFrame, text_col: str = "review_text_clean"
    ) -> DataFrame:
        """Like ``score``, but use the full rule model, including English idioms and set phrases."""
        words = F.col("phrase_tokens")
        terms = F.col("terms")
        terms_df = self.with_terms(
            df.withColumn("phrase_tokens", phrase_tokens(text_col)), words
        )
        score = phrase_score(words, terms, F.col(text_col), self.rules)
        return _with_score_and_label(terms_df, score, "sentiment").drop("phrase_tokens")

    def _score_terms(self, df: DataFrame, text_col: str, prefix: str) -> DataFrame:
        return _with_score_and_label(
            df, sentiment_score(F.col("terms"), F.col(text_col), self.rules), prefix
        )


def _with_score_and_label(df: DataFrame, score: Column, prefix: str) -> DataFrame:
    scored_df = df.withColumn(f"{prefix}_score", score).drop("terms")
    return scored_df.withColumn(
        f"{prefix}_label", sentiment_label(F.col(f"{prefix}_score"))
    )


def _build_inline_lookup(
    entries: DataFrame, n_entries: int
) -> Callable[[Column], Column]:
    """Build a lexicon lookup backed by a literal array of small, hash-bucketed maps.

    Spark map lookups are linear scans, so a single map of all entries would cost
    thousands of comparisons per token.
    """
    buckets: list[dict[str, int]] = [
        {} for _ in range(n_entries // _ENTRIES_PER_BUCKET + 1)
    ]

    def get_bucket(token: Column | str) -> Column:
        return F.pmod(F.hash(token), F.lit(len(buckets)))

    bucketed_entries = entries.select(get_bucket("token"), "token", "term").toArrow()
    for bucket, token, term in zip(*bucketed_entries.to_pydict().values(), strict=True):
        buckets[bucket][token] = term
    lookup_table = F.from_json(
        F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>"
    )
    return lambda token: F.get(lookup_table, get_bucket(token))[token]


def _read_terms(words: Column, entries: DataFrame) -> Column:
    """Look up terms in a shared Parquet copy of the lexicon, filtered to each batch's tokens."""
    folder = create_scratch_folder(entries.sparkSession, "lexicon")
    entries.write.parquet(folder.path, "append")
    uri = arrow_uri(folder)

    def lookup_terms(token_lists: pa.Array) -> pa.Array:
        batch_tokens = token_lists.values
        matches = ds.dataset(uri).to_table(
            filter=pc.field("token").isin(batch_tokens.unique())
        )
        terms = (
            matches["term"]
            .take(pc.index_in(batch_tokens, matches["token"]))
            .combine_chunks()
        )
        return pa.ListArray.from_arrays(token_lists.offsets, terms)

    return F.arrow_udf(lookup_terms, "array<int>")(words)


def _join_terms(df: DataFrame, words: Column, entries: DataFrame) -> DataFrame:
    """Add ``terms`` by joining tokens to the lexicon, once per distinct text."""
    keyed_df = df.withColumn("text_tokens", words).withColumn(
        "text_digest", F.sha2(F.array_join("text_tokens", " "), 256)
    )
    exploded_df = (
        keyed_df.select("text_digest", "text_tokens")
        .distinct()
        .select("text_digest", F.posexplode("text_tokens").alias("place", "token"))
    )
    terms_by_text = (
        skew_safe_join(exploded_df, entries, ["token"], "left")
        .groupBy("text_digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
                "terms"
            )
        )
    )
    terms = F.coalesce("terms", F.array().cast("array<int>")).alias("terms")
    return skew_safe_join(keyed_df, terms_by_text, ["text_digest"], "left").select(
        *df.columns, terms
    )
