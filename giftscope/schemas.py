"""Declared schemas of the warehouse tables.

Reading with a declared schema keeps every report independent of schema
inference and fails fast when an extract changes shape.  Timestamps carry no
time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FORM_SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("contact_id", LongType()),
    ("form_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("is_new_contact", BooleanType()),
    ("distribution_id", LongType()),
    ("source_code", StringType()),
    ("synced_at", TimestampNTZType()),
)

CONTRIBUTIONS = _schema(
    ("contribution_id", LongType()),
    ("submission_id", LongType()),
    ("amount", MONEY),
)

CONTRIBUTION_CODES = _schema(
    ("contribution_id", LongType()),
    ("code_id", LongType()),
)

CODES = _schema(
    ("code_id", LongType()),
    ("code_name", StringType()),
    ("code_type", StringType()),
)

CODE_DICTIONARY = _schema(
    ("dimension", StringType()),
    ("short_code", StringType()),
    ("label", StringType()),
)

EMAIL_MESSAGES = _schema(
    ("message_id", LongType()),
    ("message_name", StringType()),
    ("subject", StringType()),
)

EMAIL_DISTRIBUTIONS = _schema(
    ("distribution_id", LongType()),
    ("message_id", LongType()),
    ("sent_at", TimestampNTZType()),
    ("scheduled_at", TimestampNTZType()),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", LongType()),
    ("contact_id", LongType()),
    ("email", StringType()),
    ("status", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("unsubscribed_at", TimestampNTZType()),
    ("modified_at", TimestampNTZType()),
)

EMAIL_RECIPIENTS = _schema(
    ("distribution_id", LongType()),
    ("contact_id", LongType()),
    ("bounced", BooleanType()),
    ("opened_at", TimestampNTZType()),
)

SUBSCRIPTION_CHANGES = _schema(
    ("change_id", LongType()),
    ("subscription_id", LongType()),
    ("status", IntegerType()),
    ("changed_at", TimestampNTZType()),
)

CAMPAIGN_SPEND = _schema(
    ("spend_id", LongType()),
    ("campaign_code", StringType()),
    ("fiscal_year", IntegerType()),
    ("amount", MONEY),
)

TABLES: dict[str, StructType] = {
    "form_submissions": FORM_SUBMISSIONS,
    "contributions": CONTRIBUTIONS,
    "contribution_codes": CONTRIBUTION_CODES,
    "codes": CODES,
    "code_dictionary": CODE_DICTIONARY,
    "email_messages": EMAIL_MESSAGES,
    "email_distributions": EMAIL_DISTRIBUTIONS,
    "subscriptions": SUBSCRIPTIONS,
    "email_recipients": EMAIL_RECIPIENTS,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "campaign_spend": CAMPAIGN_SPEND,
}
