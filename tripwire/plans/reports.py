"""Reports over the scored set and the valid landed transactions.

All are aggregations: partial aggregates combine map-side, so a hot card or
merchant costs one small record per task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.text import currency_code, merchant_key
from tripwire.functions.time import epoch_day
from tripwire.operators.rules import rule_of
from tripwire.plans.scoring import score_transactions, scored, valid_input
from tripwire.schemas import HIGH_AMOUNT_REASON, SPEED_REASON_PREFIX, TXN_FIELDS, VALID
from tripwire.sources.tables import read_user_state

def _is_speed():
    return F.col("fraud_reason").startswith(SPEED_REASON_PREFIX)


def _is_high():
    return F.col("fraud_reason") == F.lit(HIGH_AMOUNT_REASON)


def _count_if(cond):
    return F.count(F.when(cond, 1))


def daily_alert_summary(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Per UTC day of event time: rows scored and rows flagged by each rule."""
    s = score_transactions(spark, data_dir, now_ms)
    return (
        s.groupBy(epoch_day("timestamp_ms").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _count_if(_is_speed()).alias("impossible_speed"),
            _count_if(_is_high()).alias("high_amount"),
            _count_if(F.col("fraud_reason") == F.lit(VALID)).alias("valid"),
        )
        .withColumn("flagged", F.col("impossible_speed") + F.col("high_amount"))
        .withColumn("flag_rate", F.col("flagged") / F.col("transactions"))
    )


def alert_reason_counts(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Totals per rule outcome: rows, distinct users and amount."""
    s = score_transactions(spark, data_dir, now_ms)
    return s.groupBy(rule_of().alias("rule")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").alias("total_amount"),
    )


def user_risk_summary(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Per-user activity, flags by rule, fastest apparent travel and time span."""
    s = scored(spark, data_dir, now_ms)
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _count_if(_is_speed()).alias("impossible_speed"),
        _count_if(_is_high()).alias("high_amount"),
        F.max(F.when(F.col("last_ts_ms").isNotNull(), F.col("speed_kmh"))).alias("max_speed_kmh"),
        F.min("timestamp_ms").alias("first_ts_ms"),
        F.max("timestamp_ms").alias("last_ts_ms"),
        F.sum("amount").alias("total_amount"),
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k; only k rows reach
    the final ranking window.
    """
    top = df.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_flagged_users(spark: SparkSession, data_dir: str, k: int = 20, now_ms=None) -> DataFrame:
    """The ``k`` users with the most flagged transactions."""
    s = score_transactions(spark, data_dir, now_ms)
    per_user = s.groupBy("user_id").agg(
        _count_if(F.col("is_fraudulent")).alias("flagged"), F.count(F.lit(1)).alias("transactions")
    ).filter(F.col("flagged") > 0)
    ranked = _ranked(per_user, [F.col("flagged").desc(), F.col("user_id").asc()], k)
    return ranked.select(
        "rank", "user_id", "flagged", "transactions", (F.col("flagged") / F.col("transactions")).alias("share")
    )


def merchant_alert_rates(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Per merchant (case and spacing ignored): rows, flags and flag rate."""
    s = score_transactions(spark, data_dir, now_ms)
    return (
        s.groupBy(merchant_key("merchant_id").alias("merchant_key"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _count_if(F.col("is_fraudulent")).alias("flagged"),
            _count_if(_is_high()).alias("high_amount"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("flag_rate", F.col("flagged") / F.col("transactions"))
    )


def top_merchants_by_count(spark: SparkSession, data_dir: str, k: int = 10, now_ms=None) -> DataFrame:
    """The ``k`` busiest merchants by valid transactions."""
    v = valid_input(spark, data_dir, now_ms)
    per = v.groupBy(merchant_key("merchant_id").alias("merchant_key")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("users")
    )
    ranked = _ranked(per, [F.col("transactions").desc(), F.col("merchant_key").asc()], k)
    return ranked.select("rank", "merchant_key", "transactions", "users")


def currency_amount_summary(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Amounts per currency code (trimmed, upper-cased) over valid transactions."""
    v = valid_input(spark, data_dir, now_ms)
    return v.groupBy(currency_code("currency").alias("currency_code")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        _count_if(F.col("amount") > 2000).alias("above_2000"),
    )


def user_daily_spend(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Per user, UTC day and currency: count, spend, largest amount and distinct merchants."""
    v = valid_input(spark, data_dir, now_ms)
    return v.groupBy(
        "user_id", epoch_day("timestamp_ms").alias("day"), currency_code("currency").alias("currency_code")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct(merchant_key("merchant_id")).alias("merchants"),
    )


def new_users_per_day(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Per UTC day: active card holders and those seen for the first time (no saved state)."""
    v = valid_input(spark, data_dir, now_ms).select("user_id", epoch_day("timestamp_ms").alias("day"))
    active = v.groupBy("day").agg(F.count_distinct("user_id").alias("active_users"))
    first_day = v.groupBy("user_id").agg(F.min("day").alias("day"))
    known = read_user_state(spark, data_dir).select("user_id")
    new = (
        first_day.join(known, "user_id", "left_anti")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return active.join(new, "day", "left").select(
        "day", "active_users", F.coalesce(F.col("new_users"), F.lit(0)).cast("bigint").alias("new_users")
    )


def geo_cell_activity(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Activity and flags per one-degree latitude-longitude cell."""
    s = score_transactions(spark, data_dir, now_ms)
    return s.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        _count_if(F.col("is_fraudulent")).alias("flagged"),
        F.count_distinct("user_id").alias("users"),
    )


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids landed with different contents (corrected or colliding records)."""
    from tripwire.sources.tables import read_transactions

    t = read_transactions(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    others = [c for c in TXN_FIELDS if c != "transaction_id"]
    # Grouping keys treat null = null and NaN = NaN, as version equality needs.
    versions = t.groupBy("transaction_id", *others).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("amount").alias("amounts"),
        )
        .filter(F.col("versions") >= 2)
        .select("transaction_id", F.col("rows").cast("bigint"), "versions", "amounts")
    )


def approx_distinct_merchants(spark: SparkSession, data_dir: str, rsd: float = 0.01, now_ms=None) -> DataFrame:
    """Approximate distinct merchants per user (HyperLogLog++)."""
    v = valid_input(spark, data_dir, now_ms)
    return v.groupBy("user_id").agg(
        F.greatest(F.approx_count_distinct(merchant_key("merchant_id"), rsd), F.lit(1))
        .cast("bigint")
        .alias("approx_merchants")
    )


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_amount_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, now_ms=None
) -> DataFrame:
    """Approximate amount percentiles per currency code, each a value that occurs."""
    v = valid_input(spark, data_dir, now_ms)
    q = F.percentile_approx("amount", QUANTILES, accuracy)
    return v.groupBy(currency_code("currency").alias("currency_code")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "currency_code",
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])],
    )


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 100_000, now_ms=None
) -> DataFrame:
    """Distribution of apparent speeds over legs with a previous row, and the share above the limit."""
    s = scored(spark, data_dir, now_ms).filter(F.col("last_ts_ms").isNotNull())
    q = F.percentile_approx("speed_kmh", QUANTILES, accuracy)
    return s.agg(
        F.count(F.lit(1)).alias("legs"),
        q.alias("_q"),
        _count_if(F.col("speed_kmh") > 1200).alias("_above"),
    ).select(
        "legs",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])],
        F.try_divide(F.col("_above"), F.col("legs")).alias("share_above_limit"),
    )
