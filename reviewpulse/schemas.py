"""Schemas and constraints for review messages and all stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSITIVE = "Positivo"
NEUTRAL = "Neutro"
NEGATIVE = "Negativo"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
LABEL_COUNT_COLUMNS = {"positivos": POSITIVE, "neutros": NEUTRAL, "negativos": NEGATIVE}

MIN_RATING, MAX_RATING = 1, 5

VALENCE = "valence"
BOOSTER = "booster"
NEGATOR = "negator"
CONTRAST = "contrast"
MAX_WEIGHT = 4

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
WEIGHT = DecimalType(4, 3)
STORED_RATING = DecimalType(4, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Lengths are measured in Unicode code points."""

    name: str
    type: DataType = TEXT
    required: bool = False
    max_length: int | None = None
    allowed: tuple = ()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def plus(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended."""
        return TableSpec(self.name, self.fields + fields, self.key)


# The fields of a JSON review message, as sent by producers.
REVIEW_MESSAGE = TableSpec(
    "review",
    (
        Field("review_id"),
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("user_id"),
        Field("rating", INT),
        Field("review_text"),
        Field("country"),
        Field("timestamp"),
    ),
)

# Column names match the JSON keys, except that the unparsed timestamp becomes ``raw_timestamp``.
COLUMN_BY_JSON_KEY = {name: name for name in REVIEW_MESSAGE.columns} | {
    "timestamp": "raw_timestamp"
}
REVIEW_FIELDS = tuple(
    Field(COLUMN_BY_JSON_KEY[f.name], f.type) for f in REVIEW_MESSAGE.fields
)
REVIEW_COLUMNS = [field.name for field in REVIEW_FIELDS]

BATCH_FILE = Field("batch_file")
VIOLATIONS = Field("violations")

FACTS = TableSpec(
    "reviews_sentiment",
    (
        Field("review_id", required=True, max_length=36),
        Field("product_id", required=True, max_length=10),
        Field("product_name", required=True, max_length=200),
        Field("category", max_length=100),
        Field("user_id", max_length=36),
        Field(
            "rating",
            INT,
            required=True,
            allowed=tuple(range(MIN_RATING, MAX_RATING + 1)),
        ),
        Field("review_text", max_length=2000),
        Field("country", max_length=2),
        Field("event_ts", INSTANT),
        Field("sentiment_score", DOUBLE),
        Field("sentiment_label", allowed=LABELS),
        Field("processed_at", INSTANT, required=True),
    ),
    key=("review_id",),
)

# Lineage columns record each fact's source file and the logged run that inserted it, if any.
FACTS_WITH_LINEAGE = FACTS.plus(BATCH_FILE, Field("run_id"))

PRODUCT_SUMMARY = TableSpec(
    "agg_by_product",
    (
        Field("product_id", required=True, max_length=10),
        Field("product_name", required=True, max_length=200),
        Field("category", max_length=100),
        Field("total_reviews", LONG, required=True),
        Field("avg_rating", STORED_RATING),
        Field("avg_sentiment", DOUBLE),
        Field("positivos", LONG, required=True),
        Field("neutros", LONG, required=True),
        Field("negativos", LONG, required=True),
        Field("last_updated", INSTANT),
    ),
    key=("product_id",),
)

HOURLY_SUMMARY = TableSpec(
    "agg_timeseries",
    (
        Field("hour_bucket", INSTANT, required=True),
        Field("category", required=True, max_length=100),
        Field("num_reviews", LONG, required=True),
        Field("avg_sentiment", DOUBLE),
        Field("avg_rating", STORED_RATING),
    ),
    key=("hour_bucket", "category"),
)

COUNTRY_SUMMARY = TableSpec(
    "agg_by_country",
    (
        Field("country", required=True, max_length=2),
        Field("total_reviews", LONG, required=True),
        Field("avg_sentiment", DOUBLE),
    ),
    key=("country",),
)

ERROR_LOG = TableSpec(
    "job_errors",
    (
        Field("job_name"),
        Field("run_id"),
        Field("error_message"),
        Field("failed_at", INSTANT, required=True),
    ),
)

RUN_LOG = TableSpec(
    "run_log",
    (
        Field("run_id", required=True),
        Field("input_file"),
        Field("run_status", required=True),
        Field("rows_read", LONG),
        Field("rows_scored", LONG),
        Field("rows_inserted", LONG),
    ),
    key=("run_id",),
)

# Files landed by ingestion. ``plain_name`` omits the sequence suffix added to duplicate names.
UPLOAD_LOG = TableSpec(
    "upload_log",
    (
        BATCH_FILE,
        Field("plain_name"),
        Field("flushed_at", INSTANT),
        Field("first_received_at", INSTANT),
        Field("first_message_id", LONG),
        Field("delivery"),
    ),
    key=("batch_file",),
)

ARCHIVE = TableSpec(
    "archive",
    (
        Field("run_date", DateType()),
        BATCH_FILE,
        *(
            Field("review_text_clean" if f.name == "review_text" else f.name, f.type)
            for f in FACTS.fields
        ),
    ),
    key=("run_date", "batch_file", "review_id"),
)

REJECTED_REVIEWS = TableSpec(
    "reviews",
    (
        *REVIEW_FIELDS,
        BATCH_FILE,
        Field("landed_at", INSTANT),
        VIOLATIONS,
        Field("copies", LONG),
    ),
)

QUEUE_MESSAGE = TableSpec(
    "messages",
    (
        Field("message_id", LONG),
        Field("received_at", INSTANT),
        Field("body", BinaryType()),
    ),
    key=("message_id",),
)
REJECTED_MESSAGES = QUEUE_MESSAGE.plus(Field("verdict"))

LEXICON = TableSpec(
    "lexicon",
    (
        Field("token", required=True),
        Field("kind", required=True, allowed=(VALENCE, BOOSTER, NEGATOR, CONTRAST)),
        Field("weight", WEIGHT, required=True),
    ),
    key=("token",),
)
MERGED_LEXICON = LEXICON.plus(Field("from_upload", BooleanType()))

LEARNED_LEXICON = TableSpec(
    "learned_lexicon",
    (Field("token"), Field("kind"), Field("n_reviews", LONG), Field("weight", WEIGHT)),
    key=("token",),
)

LEXICON_LINES = TableSpec(
    "lexicon_lines", (Field("line_no", LONG), Field("line")), key=("line_no",)
)
SKIPPED_LEXICON_LINES = LEXICON_LINES.plus(Field("problem"))
