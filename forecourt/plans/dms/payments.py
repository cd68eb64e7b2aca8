"""Compute first payment and payoff dates for financed deals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    date_add,
    day,
    greatest,
    least,
    lit,
    sequence,
    transform,
    trunc,
    upper,
    when,
)

from forecourt.functions.base import recode
from forecourt.functions.numbers import zero_to_null, null_to_zero
from forecourt.functions.text import empty
from forecourt.functions.times import plus_days, plus_months, to_date
from forecourt.plans.dms.deals import RECORD_KEY
from forecourt.sources.landing import ALL_TIME, LandingRange
from forecourt.sources.tables import read_table

# Interval between payments for each frequency, in days or calendar months.
PAYMENT_INTERVAL_DAYS = {
    "WEEKLY": 7,
    "BI_WEEKLY": 14,
    "FORTNIGHTLY": 14,
    "SEMI_MONTHLY": 15,
    "YEARLY": 365,
    "ONE_TIME": 0,
}
PAYMENT_INTERVAL_MONTHS = {"MONTHLY": 1, "QUARTERLY": 3, "SEMI_ANNUALLY": 6}
# Days covered by one payment, used to convert a term to months.
DAYS_COVERED = PAYMENT_INTERVAL_DAYS | {
    "ONE_TIME": 1,
    "QUARTERLY": 91,
    "SEMI_ANNUALLY": 182,
}
DAYS_PER_MONTH = 30.44


def compute_payment_schedule(deals: DataFrame) -> DataFrame:
    """Compute the first payment date, payoff date and term in months for each distinct deal record."""
    start_date = coalesce(
        *[to_date(name) for name in ("contract_date", "delivery_date", "promised_date")]
    )
    terms = deals.select(
        *RECORD_KEY,
        plus_days(start_date, null_to_zero("payment.days_to_first")).alias(
            "first_payment"
        ),
        upper("payment.frequency").alias("frequency"),
        col("payment.term").cast("bigint").alias("term"),
    ).distinct()

    first_payment = col("first_payment")
    frequency = col("frequency")
    term = col("term")
    payoff_date = coalesce(
        plus_days(
            first_payment, null_to_zero(term) * recode(frequency, PAYMENT_INTERVAL_DAYS)
        ),
        _add_months_stepwise(
            first_payment,
            greatest(term, lit(0)),
            recode(frequency, PAYMENT_INTERVAL_MONTHS),
        ),
    )
    converted_term = ceil(
        zero_to_null(term) * recode(frequency, DAYS_COVERED) / DAYS_PER_MONTH
    )
    term_months = when(empty(frequency) | (frequency == "MONTHLY"), term).otherwise(
        converted_term
    )
    return terms.select(
        *RECORD_KEY,
        first_payment,
        payoff_date.alias("payoff_date"),
        term_months.alias("term_months"),
    )


def deal_payment_schedule(
    spark: SparkSession, source: str, landed: LandingRange = ALL_TIME
) -> DataFrame:
    """Return the first payment date, expected payoff date and term in months for each deal.

    The schedule starts from the contract date, falling back to the actual and then the promised delivery
    date. The payoff date is null if the frequency is unknown.
    """
    return compute_payment_schedule(read_table(spark, source, "deal_records", landed))


def _add_months_stepwise(
    start_date: Column, num_steps: Column, interval_months: Column
) -> Column:
    """Add `interval_months` repeatedly, carrying forward any day of month that was clamped to a shorter month's end.

    The resulting day of month is the minimum across all steps. The months visited repeat yearly, so 24
    steps cover all of them, including a non-leap February if February is visited.
    """
    steps = sequence(lit(0), least(num_steps, lit(24)))
    min_day = array_min(
        transform(
            steps, lambda step: day(plus_months(start_date, step * interval_months))
        )
    )
    return date_add(
        trunc(plus_months(start_date, num_steps * interval_months), "month"),
        min_day - 1,
    )
