"""Test the scorer against hand-calculated scores and a fraction-based reference implementation."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reviewpulse.functions.sentiment import SentimentRules, sentiment_label
from reviewpulse.jobs.lexicons import import_lexicon_upload
from reviewpulse.operators.scoring import Scorer
from reviewpulse.operators.validation import violations
from reviewpulse.schemas import LEXICON, SKIPPED_LEXICON_LINES
from reviewpulse.session import create_local_df
from reviewpulse.sources.lexicon import read_upload, starter_lexicon
from reviewpulse.streaming.job import StreamJob
from tests.support import LEXICON_ENTRIES, evaluate, final_plan, rows


def scores(spark, scorer: Scorer, texts: list) -> list[float]:
    reviews = create_local_df(
        spark, list(enumerate(texts)), "n int, review_text string"
    ).repartition(2)
    return [
        score
        for _, score in rows(scorer.clean_and_score(reviews), "n", "sentiment_score")
    ]


def reference_score(text: str, rules: SentimentRules) -> float:
    tokens = [
        token for raw_token in text.split() if (token := raw_token.strip(".,!?_"))
    ]
    kinds = [LEXICON_ENTRIES.get(token, (None,))[0] for token in tokens]
    total = Fraction(0)
    for index in (index for index, kind in enumerate(kinds) if kind == "valence"):
        valence = Fraction(LEXICON_ENTRIES[tokens[index]][1])
        for prev_index, decay in zip(range(index - 1, -1, -1), rules.booster_reach):
            if kinds[prev_index] == "booster":
                valence += (
                    Fraction(LEXICON_ENTRIES[tokens[prev_index]][1])
                    * decay
                    * (-1 if valence < 0 else 1)
                )
            elif kinds[prev_index] == "negator":
                valence *= rules.negation
        if "contrast" in kinds:
            is_before_contrast = index < kinds.index("contrast")
            valence *= (
                rules.before_contrast if is_before_contrast else rules.after_contrast
            )
        total += valence
    question_count = text.count("?")
    emphasis = min(text.count("!"), rules.max_exclamations) * rules.per_exclamation
    if question_count > 1:
        exceeds_limit = question_count > rules.max_questions
        emphasis += (
            rules.many_questions
            if exceeds_limit
            else question_count * rules.per_question
        )
    raw_score = (
        float(total + emphasis if total > 0 else total - emphasis) if total else 0.0
    )
    return round(raw_score / math.sqrt(raw_score * raw_score + rules.damping), 4)


def test_scores_match_hand_calculated_values(spark, scorer):
    expected = {
        None: 0.0,
        "table!!": 0.0,
        "good poor!!": 0.0,
        "ok": 0.0258,
        "Good": 0.4588,
        "bad": -0.5423,
        "very good": 0.5095,
        "slightly bad": -0.4951,
        "not good": -0.357,
        "not very good": -0.4013,
        "not a b c good": 0.4588,
        "good but slow": -0.128,
        "great!!": 0.6792,
        "great!!!!!!": 0.7326,
        "awful??": -0.6553,
    }
    assert scores(spark, scorer, list(expected)) == list(expected.values())


@pytest.mark.parametrize("max_shipped_bytes", [2**20, 0], ids=["shipped", "joined"])
@pytest.mark.parametrize(
    "rules",
    [
        SentimentRules(),
        SentimentRules(
            (Fraction(1), Fraction(1, 3)), Fraction(-2, 7), Fraction(1, 4), damping=9
        ),
    ],
    ids=["published", "custom"],
)
def test_random_text_scores_match_reference(spark, lexicon, rules, max_shipped_bytes):
    rng = random.Random(2)
    vocabulary = [*LEXICON_ENTRIES, "kettle", "good!", "?", "bad??", "_not_", "..."]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(14))) for _ in range(1500)
    ]
    scorer = Scorer(lexicon, rules, max_shipped_bytes)
    assert scores(spark, scorer, texts) == [
        reference_score(text, rules) for text in texts
    ]


@pytest.mark.parametrize("max_shipped_bytes", [2**20, 0], ids=["shipped", "looked up"])
def test_stream_scoring_supports_any_lexicon_size(
    spark, lexicon, tmp_path, max_shipped_bytes
):
    texts = ["not very good", "", "kettle", "bad but great!"]
    actual = []
    reviews = create_local_df(
        spark, list(enumerate(texts)), "n int, review_text string"
    )
    reviews.write.parquet(str(tmp_path / "feed"))
    stream = spark.readStream.schema(reviews.schema).parquet(str(tmp_path / "feed"))
    scored_df = Scorer(lexicon, max_shipped_bytes=max_shipped_bytes).clean_and_score(
        stream
    )

    def collect_scores(batch, _) -> None:
        actual.extend(score for _, score in rows(batch, "n", "sentiment_score"))

    StreamJob(scored_df, collect_scores, str(tmp_path / "checkpoint")).drain()
    assert actual == [reference_score(text, SentimentRules()) for text in texts]


def test_long_token_does_not_trigger_shuffle(spark, lexicon):
    long_token_lexicon = lexicon.withColumn("token", F.repeat("token", 300))
    reviews = spark.range(1).select(F.lit("good" * 300).alias("review_text"))
    scored_df = (
        Scorer(long_token_lexicon).clean_and_score(reviews).select("sentiment_score")
    )
    assert "Exchange" not in final_plan(scored_df) and rows(scored_df) == [(0.4588,)]


def test_long_text_is_scored_without_truncation(spark, scorer):
    neutral_text = "good poor " * 100_000
    assert scores(spark, scorer, [neutral_text, neutral_text + "bad"]) == [0.0, -0.5423]


def test_scoring_avoids_shuffles_and_python_udfs(spark, scorer):
    reviews = spark.range(10).select(F.col("id").cast("string").alias("review_text"))
    plan = final_plan(scorer.clean_and_score(reviews))
    assert "Exchange" not in plan and "Python" not in plan


def test_sentiment_label_thresholds(spark):
    values = [0.05, -0.05, 0.0499, -0.0499, 0.0, None, float("nan")]
    labels = evaluate(spark, sentiment_label, values, "double")
    assert labels == ["Positivo", "Negativo"] + ["Neutro"] * 5


def test_starter_lexicon_is_valid_and_covers_spanish_and_english(spark):
    lexicon = starter_lexicon(spark)
    assert lexicon.where(violations(LEXICON) != "").isEmpty()
    assert lexicon.count() == lexicon.select("token").distinct().count()
    positive_score, negative_score = scores(
        spark, Scorer(lexicon), ["Muy bueno, lo recomiendo", "Not reliable at all"]
    )
    assert positive_score > 0.5 and negative_score < -0.3


def test_lexicon_upload_is_merged_and_invalid_lines_are_reported(
    spark, store, lexicon, tmp_path
):
    upload_path = tmp_path / "words.tsv"
    upload_path.write_text("# mine\nLid\t-1\t0.5\t[1]\nvery\t2\nlid\t-1.5\nleak\t9\n\n")
    skipped_counts = import_lexicon_upload(
        store, read_upload(spark, str(upload_path)), lexicon
    )
    assert skipped_counts == {"comment": 1, "bad_weight": 1, "no_token": 1}
    assert rows(store.quarantine(SKIPPED_LEXICON_LINES).read(), "line_no") == [
        (1,),
        (5,),
        (6,),
    ]
    assert rows(store.lexicon.read().where("from_upload"), "token", "weight") == [
        ("lid", -1.5)
    ]
    assert scores(spark, Scorer(store.lexicon.read()), ["very lid"]) == [-0.4201]
