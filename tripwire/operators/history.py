"""Per-user history: the previous transaction, running counts and saved state.

"Previous" is the same user's preceding row in a fixed order. A plain
``Window.partitionBy("user_id")`` would send all rows of one card to one task,
and a single pooled card can hold a large share of the feed. History is
therefore a prefix scan: rows are dealt by user and, where a user has very many,
by ranges of that order. Each range is scanned for itself, and passes its last
point and row count on to the ranges after it, where the first row needs the
point and all rows the count.

A small sample of the rows, chosen by hash, tells where ranges begin. Without
crowded users a history reads its input twice: for the sample and for the scan.
With some, the scanned rows are stored, and the last point and count of each
range are taken from there.

A saved state table plugs in before the first range of its user, which is how
a run is seeded from the state an earlier run left behind.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.operators.contract import generated_id
from tripwire.schemas import ID_GENERATED, ORDER_COLUMNS, STATE_COLUMNS
from tripwire.workspace import materialize

DEFAULT_HOT_ROWS = 1_000_000
SAMPLES_PER_SLICE = 64
_SAVED = -1  # the place of saved states, before all slices


def _by(order) -> list[Column]:
    """The order's columns; generated ids play no part in it."""
    landed_id = F.when(~F.col(ID_GENERATED), F.col("transaction_id")).alias("transaction_id")
    return [landed_id if c == "transaction_id" and ID_GENERATED in order else F.col(c) for c in order]


def _order_struct(order):
    return F.struct(*_by(order))


def _marked(df: DataFrame) -> DataFrame:
    """Rows that don't say whether their id was generated came with it."""
    return df if ID_GENERATED in df.columns else df.withColumn(ID_GENERATED, F.lit(False))


def sampled(df: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """About ``SAMPLES_PER_SLICE`` in ``hot_rows`` rows, chosen by their content, to find crowded users by."""
    return df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(_each_stands_for(hot_rows))) == 0)


def _each_stands_for(hot_rows: int) -> int:
    return max(1, int(hot_rows) // SAMPLES_PER_SLICE)


def slice_bounds(sample: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, order=ORDER_COLUMNS):
    """(user_id, _bounds) of users with more than about ``hot_rows`` rows: where their slices begin, the first left out.

    ``sample`` is what :func:`sampled` gave, and should be stored. Slices follow the full ``order``, so
    that rows of one time can be in several. There are at most rows / hot_rows
    hot users and twice as many bounds, which is why they are broadcast; a join
    that shuffled by user would leave the slices of a user in one task. None if no user is crowded.
    """
    each = _each_stands_for(hot_rows)
    least = int(hot_rows) // each
    if len(sample.take(least + 1)) <= least:
        return None
    rows = F.collect_list(_order_struct(order))
    hot = _marked(sample).groupBy("user_id").agg(rows.alias("_sample")).filter(F.size("_sample") > least)
    hot = hot.select("user_id", F.round(F.size("_sample") * each / hot_rows).cast("int").alias("_slices"), F.sort_array(F.array_distinct("_sample")).alias("_sample"))
    bounds = hot.select(
        "user_id",
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.col("_slices"), F.lit(2)) - 1),
            lambda i: F.get("_sample", F.floor(i * F.size("_sample") / F.greatest(F.col("_slices"), F.lit(2))).cast("int")),
        ).alias("_bounds"),
    )
    bounds = materialize(sample.sparkSession, bounds, "crowded-users")
    return None if bounds.isEmpty() else bounds


def _bounds_of(df: DataFrame, hot_rows: int, order):
    return slice_bounds(materialize(df.sparkSession, sampled(df, hot_rows), "sampled-rows"), hot_rows, order)


def _in_slices(df: DataFrame, bounds, order) -> DataFrame:
    if bounds is None:
        return df.withColumn("_chunk", F.lit(0).cast("bigint"))
    passed = F.size(F.filter("_bounds", lambda b: b <= _order_struct(order))).cast("bigint")
    return (
        df.join(F.broadcast(bounds), "user_id", "left")
        .withColumn("_chunk", F.when(F.col("_bounds").isNull(), F.lit(0).cast("bigint")).otherwise(passed))
        .drop("_bounds")
    )


def assign_chunks(df: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, order=ORDER_COLUMNS) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary users, slices of about ``hot_rows`` rows for users with more."""
    df = _marked(df)
    return _in_slices(df, _bounds_of(df, hot_rows, order), order)


def _point(carry=()) -> Column:
    """The part of a row that the next row of its user needs."""
    return F.struct(
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("timestamp_ms").alias("ts"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )


def _saved_points(seed: DataFrame, like: DataFrame, carry=()) -> DataFrame:
    """(user_id, _last, _n) of a state table; an incomplete point is null. ``like`` has the ``carry`` columns."""
    complete = F.col("last_lat").isNotNull() & F.col("last_lon").isNotNull() & F.col("last_ts_ms").isNotNull()
    point = F.struct(
        F.col("last_lat").alias("lat"),
        F.col("last_lon").alias("lon"),
        F.col("last_ts_ms").alias("ts"),
        *[F.lit(None).cast(like.schema[c].dataType).alias(f"c_{c}") for c in carry],
    )
    return seed.select(
        "user_id", F.when(complete, point).alias("_last"), F.coalesce("recent_txn_count", F.lit(0)).cast("bigint").alias("_n")
    )


def with_previous(
    df: DataFrame, seed: DataFrame = None, order=ORDER_COLUMNS, hot_rows: int = DEFAULT_HOT_ROWS, carry=(), sample: DataFrame = None
) -> DataFrame:
    """Attach the user's previous row and the running count.

    Adds ``last_lat``, ``last_lon``, ``last_ts_ms``, ``time_diff_ms`` (null when
    there is no previous row) and ``recent_txn_count`` (1-based, plus the seed's
    count). With ``seed`` (a state table with one row per user), a user's first
    row takes the saved point as previous when all three saved values are
    present. Columns named in ``carry`` are also taken from the previous row, as
    ``last_<name>``. Missing ids of rows marked ``id_generated`` are filled in.
    A caller that has looked at the rows before passes its stored ``sample``
    of them (see :func:`sampled`).
    """
    needs_ids = ID_GENERATED in df.columns
    df = _marked(df)
    bounds = _bounds_of(df, hot_rows, order) if sample is None else slice_bounds(sample, hot_rows, order)
    rows = _in_slices(df, bounds, order)
    w = Window.partitionBy("user_id", "_chunk").orderBy(*["_id" if c == "transaction_id" else c for c in order])
    rows = rows.withColumn("_id", F.when(~F.col(ID_GENERATED), F.col("transaction_id"))).withColumns({"_pos": F.row_number().over(w), "_rank": F.rank().over(w)})
    if needs_ids:
        rows = rows.withColumn("transaction_id", F.coalesce("transaction_id", generated_id(F.col("_pos") - F.col("_rank") + 1)))
    rows = rows.withColumn("_previous", F.lag(_point(carry)).over(w)).drop("_id", "_rank")

    before = None
    if bounds is not None:
        rows = materialize(df.sparkSession, rows, "scanned-slices")
        crowded = F.broadcast(bounds.select("user_id"))
        slices = rows.join(crowded, "user_id", "left_semi").groupBy("user_id", "_chunk").agg(F.max_by(_point(carry), "_pos").alias("_last"), F.count(F.lit(1)).alias("_n"))
        if seed is not None:
            saved = _saved_points(seed, df, carry).join(crowded, "user_id", "left_semi")
            slices = slices.unionByName(saved.withColumn("_chunk", F.lit(_SAVED).cast("bigint")))
        earlier = Window.partitionBy("user_id").orderBy("_chunk")
        before = slices.select(
            "user_id",
            "_chunk",
            F.lag("_last").over(earlier).alias("_before"),
            F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_base"),
        )
    if seed is not None:
        # One row per user: joined by the columns that the rows are already partitioned by.
        others = _saved_points(seed, df, carry)
        others = others if bounds is None else others.join(crowded, "user_id", "left_anti")
        others = others.select("user_id", F.lit(0).cast("bigint").alias("_chunk"), F.col("_last").alias("_before"), F.col("_n").alias("_base"))
        before = others if before is None else before.unionByName(others)
    if before is None:
        rows = rows.withColumn("_base", F.lit(0))
    else:
        rows = rows.join(before if seed is not None else F.broadcast(before), ["user_id", "_chunk"], "left")
        rows = rows.withColumn("_previous", F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_previous"))).drop("_before")
    return rows.withColumns(
        {
            "last_lat": F.col("_previous.lat"),
            "last_lon": F.col("_previous.lon"),
            "last_ts_ms": F.col("_previous.ts"),
            "time_diff_ms": F.col("timestamp_ms") - F.col("_previous.ts"),
            "recent_txn_count": (F.coalesce("_base", F.lit(0)) + F.col("_pos")).cast("bigint"),
            **{f"last_{c}": F.col(f"_previous.c_{c}") for c in carry},
        }
    ).drop("_previous", "_base")


def with_prior_max(df: DataFrame, value: str, order, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``_prior_max``: the largest ``value`` among the user's earlier rows in ``order``.

    Uses the same slices as :func:`with_previous`.
    """
    df = _marked(df)
    bounds = _bounds_of(df, hot_rows, order)
    w = Window.partitionBy("user_id", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = _in_slices(df, bounds, order).withColumn("_prior_max", F.max(value).over(w))
    if bounds is None:
        return rows.drop("_chunk")
    rows = materialize(df.sparkSession, rows, "scanned-slices")
    slices = rows.join(F.broadcast(bounds.select("user_id")), "user_id", "left_semi").groupBy("user_id", "_chunk").agg(F.max(value).alias("_max"))
    earlier = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("user_id", "_chunk", F.max("_max").over(earlier).alias("_carry"))
    joined = rows.join(F.broadcast(before), ["user_id", "_chunk"], "left")
    return joined.withColumn("_prior_max", F.greatest("_prior_max", "_carry")).drop("_carry", "_chunk")


def restart_counts_after_expiry(df: DataFrame, ttl_ms: int, order=ORDER_COLUMNS) -> DataFrame:
    """Forget history after gaps above ``ttl_ms``: such rows get no previous and the count restarts.

    Expects the output of :func:`with_previous` (still holding ``_chunk`` and
    ``_pos``). ``recent_txn_count`` becomes the 1-based position since the
    last restart; the restart position is carried across chunks like the
    previous row is.
    """
    expired = F.col("time_diff_ms").isNotNull() & (F.col("time_diff_ms") > F.lit(int(ttl_ms)))
    gpos = F.col("recent_txn_count")
    marked = df.withColumn(
        "_restart", F.when(expired | F.col("last_ts_ms").isNull(), gpos)
    )
    w = Window.partitionBy("user_id", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_rmax", F.max("_restart").over(w))
    summary = marked.groupBy("user_id", "_chunk").agg(F.max("_restart").alias("_cr"))
    ws = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("user_id", "_chunk", F.max("_cr").over(ws).alias("_carry"))
    out = marked.join(carried, ["user_id", "_chunk"], "left")
    start = F.coalesce(F.col("_rmax"), F.col("_carry"), F.lit(1))
    return out.withColumns(
        {
            "last_lat": F.when(expired, F.lit(None)).otherwise(F.col("last_lat")),
            "last_lon": F.when(expired, F.lit(None)).otherwise(F.col("last_lon")),
            "last_ts_ms": F.when(expired, F.lit(None)).otherwise(F.col("last_ts_ms")),
            "time_diff_ms": F.when(expired, F.lit(None)).otherwise(F.col("time_diff_ms")),
            "recent_txn_count": (gpos - start + 1).cast("bigint"),
        }
    ).drop("_restart", "_rmax", "_carry")


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop("_chunk", "_pos")


# ---------------------------------------------------------------- state tables


def state_snapshot(txns: DataFrame, order=ORDER_COLUMNS) -> DataFrame:
    """The state a scoring run leaves: each user's last point and time, and the row count.

    A plain aggregation: partial aggregates combine map-side, so a hot user
    costs one small record per task.
    """
    return _marked(txns).groupBy("user_id").agg(
        F.max_by(
            F.struct(
                F.col("latitude").alias("last_lat"),
                F.col("longitude").alias("last_lon"),
                F.col("timestamp_ms").alias("last_ts_ms"),
            ),
            _order_struct(order),
        ).alias("_s"),
        F.count(F.lit(1)).alias("recent_txn_count"),
    ).select("user_id", "_s.*", "recent_txn_count")


def states_by_day(txns: DataFrame, seed: DataFrame, day: Column, order=ORDER_COLUMNS) -> DataFrame:
    """Each user's state at the end of every ``day`` with rows, as ``day`` and the state columns; counts go on from the seed's.

    ``day`` must not decrease along ``order``. Rows are reduced to one for
    each user and day before the shuffle.
    """
    daily = _marked(txns).groupBy("user_id", day.alias("day")).agg(
        F.max_by(_point(), _order_struct(order)).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    so_far = F.sum("_n").over(Window.partitionBy("user_id").orderBy("day"))
    return daily.join(seed.select("user_id", F.col("recent_txn_count").alias("_saved")), "user_id", "left").select(
        "day",
        "user_id",
        F.col("_last.lat").alias("last_lat"),
        F.col("_last.lon").alias("last_lon"),
        F.col("_last.ts").alias("last_ts_ms"),
        (so_far + F.coalesce("_saved", F.lit(0))).cast("bigint").alias("recent_txn_count"),
    )


def advance_state(old: DataFrame, batch_state: DataFrame) -> DataFrame:
    """State after a batch: batch users take the batch's last point and the summed count;
    users absent from the batch keep their old row unchanged.

    ``batch_state`` holds the batch's own snapshot (its counts start at 0).
    """
    o = old.select(
        "user_id",
        F.col("last_lat").alias("_olat"),
        F.col("last_lon").alias("_olon"),
        F.col("last_ts_ms").alias("_ots"),
        F.col("recent_txn_count").alias("_on"),
    )
    j = batch_state.join(o, "user_id", "full_outer")
    in_batch = F.col("recent_txn_count").isNotNull()
    return j.select(
        "user_id",
        F.when(in_batch, F.col("last_lat")).otherwise(F.col("_olat")).alias("last_lat"),
        F.when(in_batch, F.col("last_lon")).otherwise(F.col("_olon")).alias("last_lon"),
        F.when(in_batch, F.col("last_ts_ms")).otherwise(F.col("_ots")).alias("last_ts_ms"),
        (F.coalesce(F.col("recent_txn_count"), F.lit(0)) + F.coalesce(F.col("_on"), F.lit(0)))
        .cast("bigint")
        .alias("recent_txn_count"),
    )


def state_as_of(txns: DataFrame, as_of_ms: int, order=ORDER_COLUMNS) -> DataFrame:
    """Every user's state as it stood just before ``as_of_ms``."""
    return state_snapshot(txns.filter(F.col("timestamp_ms") < F.lit(int(as_of_ms))), order)


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold a newer state table into an older one.

    Counts add up. Position and time come from the state with the later
    ``last_ts_ms``; a null time loses to any other; on equal times the new
    state wins.
    """
    both = old.select(*STATE_COLUMNS, F.lit(0).alias("_newer")).unionByName(
        new.select(*STATE_COLUMNS, F.lit(1).alias("_newer"))
    )
    rank = F.struct(F.col("last_ts_ms").isNotNull(), F.col("last_ts_ms"), F.col("_newer"))
    return both.groupBy("user_id").agg(
        F.max_by(F.struct("last_lat", "last_lon", "last_ts_ms"), rank).alias("_s"),
        F.sum(F.coalesce(F.col("recent_txn_count"), F.lit(0))).cast("bigint").alias("recent_txn_count"),
    ).select("user_id", "_s.*", "recent_txn_count")


def prune_idle(state: DataFrame, as_of_ms: int, ttl_ms: int) -> DataFrame:
    """Keep states whose last time is known and at most ``ttl_ms`` before ``as_of_ms``."""
    return state.filter(
        F.col("last_ts_ms").isNotNull() & (F.lit(int(as_of_ms)) - F.col("last_ts_ms") <= F.lit(int(ttl_ms)))
    )


def against_snapshot(txns: DataFrame, state: DataFrame) -> DataFrame:
    """Compare every row with its user's saved state only, not with other batch rows.

    An equi-join on user_id; adaptive execution chooses the strategy and splits
    a skewed user's partition, replicating the single state row it needs.
    """
    s = state.select(
        "user_id",
        F.col("last_lat").alias("_slat"),
        F.col("last_lon").alias("_slon"),
        F.col("last_ts_ms").alias("_sts"),
    )
    complete = F.col("_slat").isNotNull() & F.col("_slon").isNotNull() & F.col("_sts").isNotNull()
    return (
        txns.join(s, "user_id", "left")
        .withColumns(
            {
                "last_lat": F.when(complete, F.col("_slat")),
                "last_lon": F.when(complete, F.col("_slon")),
                "last_ts_ms": F.when(complete, F.col("_sts")),
            }
        )
        .withColumn("time_diff_ms", F.col("timestamp_ms") - F.col("last_ts_ms"))
        .drop("_slat", "_slon", "_sts")
    )
