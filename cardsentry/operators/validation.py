"""Record validation: raw transactions and raw JSON scoring requests.

Both validators keep every input row and attach ``valid`` and an ``errors`` array naming each
failed rule as ``'<reason>: <column>'``. Rejected rows are never dropped silently: they go to a
quarantine table with their reasons, and later jobs read only the valid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import is_finite
from cardsentry.sources.schemas import LABEL, RAW_NUMERIC, REQUEST_FIELDS

_INF = float("inf")

# Reasons a scoring request is rejected, in the order they are reported.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NOT_NUMERIC = "not_numeric"
NOT_FINITE = "not_finite"
NEGATIVE_AMOUNT = "negative_amount"
REQUEST_REASONS = [MALFORMED, MISSING_FIELD, NOT_NUMERIC, NOT_FINITE, NEGATIVE_AMOUNT]

# A JSON number: optional minus, integer part without leading zeros, optional fraction and exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Non-numeric number tokens a lenient JSON writer emits in value position.
NON_FINITE_TOKEN = r"([\[:,]\s*)(?:[+-]?Infinity|[+-]?INF|NaN)(?=\s*[,\]}])"
# Stand-in for such a token: a number beyond the double range, which a strict parser reads as
# infinite. Unlike a quoted marker it cannot break a string value the pattern happens to match.
_NON_FINITE_STANDIN = "1e999"
# How a well-formed body starts that is an object rather than another JSON value.
OBJECT_START = r"^\s*\{"


def _reason(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def transaction_errors(df: DataFrame) -> Column:
    """Array naming each failed rule of a raw transaction; empty for a valid row."""
    checks = []
    for c in RAW_NUMERIC:
        x = F.col(c)
        checks.append(_reason(x.isNull(), f"missing: {c}"))
        checks.append(_reason(F.isnan(x), f"not_finite: {c}"))
        checks.append(_reason((x == F.lit(_INF)) | (x == F.lit(-_INF)), f"not_finite: {c}"))
    amount = F.col("Amount")
    checks.append(_reason(is_finite(amount) & (amount < F.lit(0.0)), "negative_amount: Amount"))
    label = F.col(LABEL)
    checks.append(_reason(label.isNull() | ~label.isin(0, 1), f"bad_label: {LABEL}"))
    return F.array_compact(F.array(*checks))


def transaction_is_valid() -> Column:
    """True exactly when ``transaction_errors`` is empty, as one compact predicate.

    ``x - x`` is 0 for a finite ``x`` and NaN for NaN or an infinity (NULL for NULL), so the sum
    of those differences is 0 only when every value is present and finite. The small expression
    keeps planning cheap wherever only the valid rows are needed.
    """
    zero = None
    for c in RAW_NUMERIC:
        d = F.col(c) - F.col(c)
        zero = d if zero is None else zero + d
    amount_ok = F.col("Amount") >= F.lit(0.0)
    label_ok = F.col(LABEL).isin(0, 1)
    return F.coalesce((zero == F.lit(0.0)) & amount_ok & label_ok, F.lit(False))


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Raw columns plus ``valid`` and ``errors``, one row per input row.

    Valid means Time, V1..V28 and Amount are present, not NaN and finite, Amount >= 0 and Class
    is 0 or 1. A negative or fractional Time and Amount 0 are valid; repeated content is checked
    like any other row.
    """
    return raw.withColumn("errors", transaction_errors(raw)).withColumn("valid", transaction_is_valid())


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Only the valid rows of ``raw``, with its original columns."""
    return raw.filter(transaction_is_valid())


# Text a lenient JSON reader gives for NaN and infinity tokens and for numbers beyond the double
# range: the name of the value in quotes, which no JSON string's content can be read back as.
NON_FINITE_TEXT = r'^"[+-]?(NaN|Infinity|INF)"$'
_FIELDS_AS_TEXT = ", ".join(f"`{f}` string" for f in REQUEST_FIELDS)


def parse_request_body(body: Column) -> Column:
    """The body and its own digest parsed strictly as a JSON array of two.

    The parser stops after the first value, so a body is parsed with something after it that it can't
    hold itself: if the digest comes second, the body is one value. Non-numeric number tokens are
    read as infinite numbers.

    Tokens such as ``NaN`` or ``Infinity`` make a body non-finite, not malformed; anything else
    a strict parser rejects (truncation, an empty body, repeated keys) stays NULL.
    """
    marked = F.regexp_replace(body, NON_FINITE_TOKEN, f"$1 {_NON_FINITE_STANDIN}")
    return F.try_parse_json(F.concat(F.lit("["), marked, F.lit(',"'), F.md5(body), F.lit('"]')))


def is_json_object(body: Column) -> Column:
    """True when the whole body is one well-formed JSON object."""
    strict = parse_request_body(body)
    alone = F.try_variant_get(strict, "$[1]", "string") == F.md5(body)
    return F.coalesce(alone & body.rlike(OBJECT_START), F.lit(False))


def _field_error(field: Column, name: Column) -> Column:
    """What is wrong with one field's ``texts`` and ``numbers`` entry, or NULL."""
    text, number = field["texts"], field["numbers"]
    reason = (
        F.when(text.isNull(), MISSING_FIELD)
        .when(number.isNull(), F.when(text.rlike(NON_FINITE_TEXT), NOT_FINITE).otherwise(NOT_NUMERIC))
        .when(~is_finite(number), NOT_FINITE)
        .when((name == "Amount") & (number < 0), NEGATIVE_AMOUNT)
    )
    return F.concat(reason, F.lit(": "), name)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each JSON request body; typed fields for accepted ones, reasons for rejected ones.

    Output: ``request_id, received_at, body, valid, errors, Time, Amount, V1..V28``. A field is
    accepted as a JSON number or a string holding one (``"1.5"``, ``"2e-3"``); it must be finite
    and Amount must not be negative. Extra fields are ignored; field names are case-sensitive.
    One lenient pass reads every field as text; a strict parse only decides well-formedness.
    One row is generated from each parsed one: a filter on the result then stays behind the parsing,
    where it would otherwise repeat it for every field that it depends on.
    """
    parsed = requests.select(
        "request_id", "received_at", "body",
        is_json_object(F.col("body")).alias("is_object"),
        F.from_json(F.col("body"), _FIELDS_AS_TEXT).alias("fields"),
    )
    texts = parsed.withColumn("texts", F.array(*[F.col("fields").getField(f) for f in REQUEST_FIELDS])).drop("fields")
    numbers = texts.withColumn("numbers", F.transform("texts", lambda text: F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))))
    found = F.zip_with(F.arrays_zip("texts", "numbers"), F.array(*map(F.lit, REQUEST_FIELDS)), _field_error)
    errors = F.when(F.col("is_object"), F.array_compact(found)).otherwise(F.array(F.lit(f"{MALFORMED}: body")))
    checked = numbers.select("request_id", "received_at", "body", F.inline(F.array(F.struct(errors.alias("errors"), "numbers"))))
    valid = F.size("errors") == F.lit(0)
    typed = [F.when(valid, F.col("numbers")[i]).alias(f) for i, f in enumerate(REQUEST_FIELDS)]
    return checked.select("request_id", "received_at", "body", valid.alias("valid"), "errors", *typed)


def rejection_reasons(errors: Column) -> Column:
    """Distinct reason names of an errors array (the text before the colon)."""
    return F.array_distinct(F.transform(errors, lambda e: F.split(e, ":").getItem(0)))


def request_rejection_summary(checked: DataFrame) -> DataFrame:
    """Rejected requests per reason, each request once per reason, plus ``'any'`` for all rejected."""
    rejected = checked.filter(~F.col("valid"))
    reasons = F.array_append(rejection_reasons(F.col("errors")), F.lit("any"))
    return rejected.select(F.explode(reasons).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("n_requests"))


def quarantine_transactions(checked: DataFrame) -> DataFrame:
    """Invalid transactions with all raw columns and their reasons."""
    return checked.filter(~F.col("valid")).drop("valid")


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Rejected requests with the original body text and their reasons."""
    return checked.filter(~F.col("valid")).select("request_id", "received_at", "body", "errors")

