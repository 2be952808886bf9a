"""Column names, table schemas and study constants.

HCP stands for healthcare professional, the recipient of a payment.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROFILE_YEAR = 2022
TARGET_YEAR = 2023

HCP_ID = "covered_recipient_profile_id"
RECIPIENT_TYPE = "covered_recipient_type"
STATE = "recipient_state"
SPECIALTY_PATH = "specialty_path"
PAYER = "manufacturer_name"
AMOUNT = "amount"
NATURE = "nature"
YEAR = "program_year"
DATE = "date_of_payment"
SPECIALTY = "specialty"
LABEL = "retenu"
REMOVED = "removed"

# Maps the nine source columns of the public payments data to the names used in this library.
SOURCE_COLUMNS = {
    "covered_recipient_profile_id": HCP_ID,
    "covered_recipient_type": RECIPIENT_TYPE,
    "recipient_state": STATE,
    "covered_recipient_specialty_1": SPECIALTY_PATH,
    "applicable_manufacturer_or_applicable_gpo_making_payment_name": PAYER,
    "total_amount_of_payment_usdollars": AMOUNT,
    "nature_of_payment_or_transfer_of_value": NATURE,
    "program_year": YEAR,
    "date_of_payment": DATE,
}
PAYMENT_COLUMNS = list(SOURCE_COLUMNS.values())

# Maps each profile column holding a payment nature's share of the total amount to that nature's exact label.
TRACKED_NATURES = {
    "share_food": "Food and Beverage",
    "share_travel": "Travel and Lodging",
    "share_consulting": "Consulting Fee",
    "share_speaker": "Compensation for services other than consulting, including serving as faculty or as a speaker at a venue other than a continuing education program",
    "share_education": "Education",
}

# Count and amount features. Unlike the share features, these are heavy-tailed.
SIZE_FEATURES = [
    "n_payments",
    "total_amount",
    "mean_amount",
    "median_amount",
    "n_manufacturers",
    "n_natures",
]
NUMERIC_FEATURES = [*SIZE_FEATURES, *TRACKED_NATURES]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
UTC_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Fail fast on missing or mistyped columns, since the Parquet reader would fill a missing column with nulls."""

    def normalise_type(data_type: DataType) -> str:
        return data_type.simpleString().replace("timestamp_ntz", "timestamp")

    actual_types = {field.name: normalise_type(field.dataType) for field in actual}
    mismatches = [
        f"{field.name} should be {normalise_type(field.dataType)} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != normalise_type(field.dataType)
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


_SOURCE_COLUMN_TYPES = dict.fromkeys(SOURCE_COLUMNS, TEXT)

INPUT_SCHEMAS = {
    "payments_raw": struct(**_SOURCE_COLUMN_TYPES),
    "api_pages": struct(
        page_id=LONG,
        download_id=LONG,
        dataset_year=INT,
        state_filter=TEXT,
        page_offset=LONG,
        fetched_at=UTC_TIME,
        body=TEXT,
    ),
    "api_records": struct(
        record_id=LONG,
        download_id=LONG,
        dataset_year=INT,
        state_filter=TEXT,
        **_SOURCE_COLUMN_TYPES,
    ),
    "bulk_files": struct(file_id=LONG, file_name=TEXT, content=TEXT),
    "payment_feed": struct(
        change_id=LONG,
        record_id=LONG,
        change_type=TEXT,
        published_at=UTC_TIME,
        received_at=UTC_TIME,
        **_SOURCE_COLUMN_TYPES,
    ),
    "model_scores": struct(
        score_id=LONG,
        model_name=TEXT,
        **{HCP_ID: TEXT},
        proba=DOUBLE,
        scored_at=UTC_TIME,
    ),
    "model_replies": struct(
        reply_id=LONG, model_name=TEXT, replied_at=UTC_TIME, text=TEXT
    ),
    "assistant_questions": struct(
        question_id=LONG, question=TEXT, first_reply=TEXT, retry_reply=TEXT
    ),
    "forest_trees": struct(
        tree_id=LONG,
        nodes=ArrayType(
            struct(
                feature=TEXT,
                threshold=DOUBLE,
                left_child=INT,
                right_child=INT,
                weight_lost=DOUBLE,
                weight_retained=DOUBLE,
            )
        ),
    ),
}

PAYMENTS_SCHEMA = struct(
    **{
        **dict.fromkeys(PAYMENT_COLUMNS, TEXT),
        AMOUNT: DOUBLE,
        YEAR: LONG,
        SPECIALTY: TEXT,
    }
)

_FEATURE_TYPES = {
    "n_payments": LONG,
    "total_amount": DOUBLE,
    "mean_amount": DOUBLE,
    "median_amount": DOUBLE,
    "n_manufacturers": LONG,
    "n_natures": LONG,
    SPECIALTY: TEXT,
    "state": TEXT,
    **dict.fromkeys(TRACKED_NATURES, DOUBLE),
}
FEATURE_COLUMNS = list(_FEATURE_TYPES)
PROFILES_SCHEMA = struct(**{HCP_ID: TEXT, **_FEATURE_TYPES, LABEL: INT})
YEARLY_PROFILES_SCHEMA = struct(
    **{HCP_ID: TEXT, YEAR: LONG, **_FEATURE_TYPES, LABEL: INT}
)
