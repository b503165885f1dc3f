"""Reviews that set the fraud rules against analysts' settled decisions, and one history from both sources."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.text import merchant_key
from tripwire.operators import history, rules
from tripwire.operators.contract import validate_feed, validate_landed
from tripwire.plans.feed import dedupe_redelivered
from tripwire.plans.labels import latest_case_outcomes
from tripwire.plans.scoring import scored, valid_input
from tripwire.schemas import GUARD_MS, ID_GENERATED, SCORED_COLUMNS, TXN_FIELDS
from tripwire.sinks.lake import write_table
from tripwire.sources.tables import read_transactions, spread
from tripwire.workspace import materialize, new_run_dir, run_clock

SPEED_LIMITS = (600.0, 900.0, 1200.0, 1800.0)
AMOUNT_LIMITS = (250.0, 1000.0, 2000.0, 3000.0, 4000.0)


def _limits_passed(value, limits):
    """How many of the ascending ``limits`` the value is strictly above."""
    return sum((F.when(value > F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(0))


def backtest_limits(history_rows: DataFrame, labels: DataFrame, speed_limits, amount_limits) -> DataFrame:
    """Flags, precision and recall of both rules under every pair of limits.

    ``history_rows`` carry ``speed_kmh`` and the gap to the previous row. Rows
    are counted once by how many limits of each rule they are above, so more
    limits cost no further pass over the rows.
    """
    speeds, amounts = (sorted({float(x) for x in limits}) for limits in (speed_limits, amount_limits))
    repeat = rules.has_previous() & (F.col("time_diff_ms") < F.lit(GUARD_MS))
    speed_class = F.when(repeat, len(speeds)).when(
        rules.has_previous(), _limits_passed(F.col("speed_kmh"), speeds)
    ).otherwise(0)
    rows = history_rows.select(
        "transaction_id",
        "user_id",
        "recent_txn_count",
        speed_class.alias("speed_class"),
        _limits_passed(F.col("amount"), amounts).alias("amount_class"),
    )
    decided = labels.select("transaction_id", "user_id", "is_fraud", F.col("transaction_id").alias("label"))
    cells = (
        rows.join(decided, ["transaction_id", "user_id"], "left")
        .groupBy("label", "is_fraud", "speed_class", "amount_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("recent_txn_count").alias("position"))
    )
    # Rows without a label make up one cell for each pair of classes, so no window partition is large.
    first = F.row_number().over(Window.partitionBy("label").orderBy("position")) == 1
    cells = cells.withColumn("reviewed", F.col("label").isNotNull() & first)
    counts = cells.groupBy("speed_class", "amount_class").agg(
        F.sum("rows").alias("rows"),
        F.count_if("reviewed").alias("reviewed"),
        F.count_if(F.col("reviewed") & F.col("is_fraud")).alias("confirmed"),
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(s).alias("speed_limit"),
                F.lit(a).alias("amount_limit"),
                ((F.col("speed_class") > i) | (F.col("amount_class") > j)).alias("flag"),
            )
            for i, s in enumerate(speeds)
            for j, a in enumerate(amounts)
        ]
    )
    flagged = F.col("flag")
    totals = (
        counts.select("rows", "reviewed", "confirmed", F.inline(pairs))
        .groupBy("speed_limit", "amount_limit")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum(F.when(flagged, F.col("rows"))).alias("flagged"),
            F.sum("reviewed").alias("reviewed"),
            F.sum("confirmed").alias("confirmed"),
            F.sum(F.when(flagged, F.col("reviewed"))).alias("flagged_reviewed"),
            F.sum(F.when(flagged, F.col("confirmed"))).alias("caught"),
        )
    )
    grid = history_rows.sparkSession.createDataFrame(
        [(s, a) for s in speeds for a in amounts], "speed_limit double, amount_limit double"
    )
    return (
        grid.join(totals, ["speed_limit", "amount_limit"], "left")
        .fillna(0)
        .withColumns(
            {
                "precision": F.try_divide(F.col("caught"), F.col("flagged_reviewed")),
                "recall": F.try_divide(F.col("caught"), F.col("confirmed")),
            }
        )
    )


def threshold_backtest(
    spark: SparkSession, data_dir: str, speed_limits=SPEED_LIMITS, amount_limits=AMOUNT_LIMITS, now_ms=None
) -> DataFrame:
    """Both fraud rules replayed under other limits, against the settled decisions of reviewed transactions."""
    return backtest_limits(
        scored(spark, data_dir, now_ms), latest_case_outcomes(spark, data_dir), speed_limits, amount_limits
    )


def common_purchase_points(spark: SparkSession, data_dir: str, now_ms=None) -> DataFrame:
    """Merchants that later-defrauded cards had paid before their first confirmed fraud.

    ``lift`` compares the merchant's share of such cards with the share of
    defrauded cards among all. Payments are cut to one row for each merchant
    and card before anything else is counted.
    """
    valid = valid_input(spark, data_dir, now_ms)
    frauds = latest_case_outcomes(spark, data_dir).filter("is_fraud").select("transaction_id", "user_id")
    fraud_times = (
        valid.join(frauds, ["transaction_id", "user_id"]).groupBy("user_id").agg(F.min("timestamp_ms").alias("fraud_ms"))
    )
    paid = (
        valid.groupBy("merchant_id", "user_id")
        .agg(F.min("timestamp_ms").alias("first_ms"))
        .groupBy(merchant_key("merchant_id").alias("merchant_key"), "user_id")
        .agg(F.min("first_ms").alias("first_ms"))
    )
    paid = materialize(spark, paid.join(fraud_times, "user_id", "left"), "cards_by_merchant")
    cards, defrauded = (
        paid.groupBy("user_id")
        .agg(F.max(F.col("fraud_ms").isNotNull()).alias("defrauded"))
        .agg(F.count(F.lit(1)), F.count_if("defrauded"))
        .first()
    )
    return (
        paid.groupBy("merchant_key")
        .agg(F.count_if(F.col("first_ms") < F.col("fraud_ms")).alias("exposed_cards"), F.count(F.lit(1)).alias("cards"))
        .filter(F.col("exposed_cards") > 0)
        .withColumn("share", F.col("exposed_cards") / F.col("cards"))
        .withColumn("lift", F.col("share") / F.lit(defrauded / cards if defrauded else None).cast("double"))
    )


def score_full_card_history(
    spark: SparkSession, data_dir: str, now_ms=None, out_dir=None, hot_rows=history.DEFAULT_HOT_ROWS
) -> DataFrame:
    """Each card's transactions from the feed and the landed files, scored as one history.

    Redelivered messages and rows landed again count once, and a transaction
    with the same eight fields in both sources is one transaction, so copies
    aren't taken for simultaneous swipes. Rejected rows of both go to
    ``<out>/quarantine/feed`` and ``<out>/quarantine/files``.
    """
    out = out_dir or new_run_dir(spark, "full_card_history")
    messages = materialize(spark, validate_feed(spread(dedupe_redelivered(spark, data_dir))), "checked_feed")
    write_table(messages.filter(~F.col("accepted")), os.path.join(out, "quarantine", "feed"))
    raw = read_transactions(spark, data_dir)
    landed = materialize(spark, validate_landed(raw.distinct(), run_clock(spark, now_ms, raw)), "checked_files")
    write_table(
        landed.filter(~F.col("accepted")).select(*TXN_FIELDS, "violations"), os.path.join(out, "quarantine", "files")
    )
    both = (
        messages.filter("accepted")
        .select(*TXN_FIELDS, F.lit(False).alias(ID_GENERATED), F.lit(True).alias("in_feed"))
        .unionByName(landed.filter("accepted").select(*TXN_FIELDS, ID_GENERATED, F.lit(False).alias("in_feed")))
        .groupBy(*TXN_FIELDS)
        .agg(
            F.max(ID_GENERATED).alias(ID_GENERATED), F.max("in_feed").alias("in_feed"), F.max(~F.col("in_feed")).alias("in_files")
        )
    )
    return rules.score(history.with_previous(both, hot_rows=hot_rows)).select(*SCORED_COLUMNS, "in_feed", "in_files")
