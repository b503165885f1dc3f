"""Training features as they stood when each transaction happened.

A model that is trained on later decisions looks better than it will be in
use. Here each transaction gets only what analysts had decided before it.
Decisions become changes of a count at a time, and a transaction's features
are the sum of the changes before it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.text import merchant_key
from tripwire.functions.time import instant_ms
from tripwire.operators.contract import landed_violations
from tripwire.sources.tables import read_case_outcomes, read_transactions

FEATURE_COLUMNS = [
    "transaction_id",
    "user_id",
    "timestamp_ms",
    "card_reviews",
    "card_frauds",
    "merchant_reviews",
    "merchant_frauds",
]
_HOUR = "timestamp_ms div 3600000"


def decision_spans(cases: DataFrame) -> DataFrame:
    """(transaction_id, user_id, is_fraud, since, until): a decision counts for times after ``since`` and up to ``until``, when the next one replaces it.

    Of decisions made at one time, the one that settles the label counts: fraud first, then the smallest outcome and user.
    """
    w = Window.partitionBy("transaction_id").orderBy("decided_at", "is_fraud", F.desc("outcome"), F.desc("user_id"))
    since = instant_ms("decided_at")
    spans = cases.select("transaction_id", "user_id", "is_fraud", since.alias("since"), F.lead(since).over(w).alias("until"))
    return spans.filter(F.col("until").isNull() | (F.col("since") < F.col("until")))


def count_changes(spans: DataFrame, key: str) -> DataFrame:
    """(key, timestamp_ms, reviews, frauds): what each span adds to its key's counts, and takes back at its end."""
    fraud = F.col("is_fraud").cast("bigint")
    ends = F.array(
        F.struct(F.col("since").alias("timestamp_ms"), F.lit(1).cast("bigint").alias("reviews"), fraud.alias("frauds")),
        F.struct(F.col("until").alias("timestamp_ms"), F.lit(-1).cast("bigint").alias("reviews"), (-fraud).alias("frauds")),
    )
    return spans.select(key, F.inline(ends)).filter(F.col("timestamp_ms").isNotNull())


def with_counts_before(rows: DataFrame, changes: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_reviews`` and ``<prefix>_frauds``: the sums of the key's changes strictly before each row's ``timestamp_ms``.

    Rows are summed by key and hour, and each hour starts from the sum of
    those before it, so that a key with very many rows is spread over tasks.
    """
    counts = ["reviews", "frauds"]
    hourly = changes.groupBy(key, F.expr(_HOUR).alias("hour")).agg(*(F.sum(c).alias(c) for c in counts))
    hours = rows.select(key, F.expr(_HOUR).alias("hour")).distinct().select("*", *(F.lit(0).cast("bigint").alias(c) for c in counts))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hourly.unionByName(hours)
        .groupBy(key, "hour")
        .agg(*(F.sum(c).alias(c) for c in counts))
        .select(key, "hour", *(F.sum(c).over(earlier).alias(c) for c in counts))
        .filter("reviews != 0 or frauds != 0")
    )
    # In time order: what was carried over, then rows before changes of the same time.
    timeline = (
        rows.select(key, F.expr(_HOUR).alias("hour"), "timestamp_ms", F.lit(0).alias("kind"), F.struct(*rows.columns).alias("row"))
        .unionByName(changes.withColumns({"hour": F.expr(_HOUR), "kind": F.lit(1)}), allowMissingColumns=True)
        .unionByName(carried.withColumn("kind", F.lit(-1)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, "hour").orderBy(F.asc_nulls_first("timestamp_ms"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(f"{prefix}_{c}") for c in counts]
    return timeline.select("kind", "row", *sums).filter("kind = 0").select("row.*", *(f"{prefix}_{c}" for c in counts))


def features_before(txns: DataFrame, cases: DataFrame) -> DataFrame:
    """:data:`FEATURE_COLUMNS` of every valid row of ``txns``, fields as landed. Rows without a time have no counts."""
    valid = txns.filter(F.size(landed_violations()) == 0)
    rows = valid.select("transaction_id", "user_id", "timestamp_ms", merchant_key("merchant_id").alias("merchant"))
    timed = rows.filter(F.col("timestamp_ms").isNotNull())
    spans = decision_spans(cases)
    # A decision concerns a merchant once the card's payment there has been made.
    reviewed = timed.join(spans.select("transaction_id", "user_id").distinct(), ["transaction_id", "user_id"], "left_semi")
    paid = reviewed.groupBy("transaction_id", "user_id", "merchant").agg(F.min("timestamp_ms").alias("paid_ms"))
    at_merchants = (
        spans.join(paid, ["transaction_id", "user_id"])
        .withColumn("since", F.greatest("since", "paid_ms"))
        .filter(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )
    counted = with_counts_before(timed, count_changes(spans, "user_id"), "user_id", "card")
    counted = with_counts_before(counted, count_changes(at_merchants, "merchant"), "merchant", "merchant")
    untimed = rows.filter(F.col("timestamp_ms").isNull())
    return counted.unionByName(untimed, allowMissingColumns=True).select(*FEATURE_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and confirmed frauds of each transaction's card and merchant that were known when it happened."""
    return features_before(read_transactions(spark, data_dir), read_case_outcomes(spark, data_dir))
