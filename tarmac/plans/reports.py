"""Reports over the gold star schema (one fact, three dimensions).

Plans pre-aggregate the fact on its join key before joining a dimension: the
fact is the large, skewed side (a group-block passenger or a busy flight can
hold a large share of bookings), and a partial aggregation on the key collapses
such hot keys map-side. The join then meets one row per key on each side, and
adaptive execution picks broadcast or sort-merge from the sizes it measures.

Money columns: each amount is rounded half-up to cents and summed exactly as a
decimal (``tarmac.functions.money``); NULL amounts are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.money import cents

ROUTE = ("origin", "destination")


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    """Bookings and exact cent revenue per key (partial aggregation, skew-safe)."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.sum(cents("amount")).alias("__rev"))


def _rollup(df: DataFrame, *groups: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.sum("__n").alias("n_bookings"),
        F.sum("__rev").cast("double").alias("revenue"),
    )


def _with_flight(per_flight: DataFrame, dim_flights: DataFrame, *attrs: str) -> DataFrame:
    """Attach flight attributes; a NULL or unknown flight_id gets NULLs."""
    return per_flight.join(dim_flights.select("flight_id", *attrs), "flight_id", "left")


def revenue_by_airline(fact: DataFrame, dim_flights: DataFrame) -> DataFrame:
    joined = _with_flight(_per_key(fact, "flight_id"), dim_flights, "airline")
    return _rollup(joined, "airline")


def revenue_by_route(fact: DataFrame, dim_flights: DataFrame) -> DataFrame:
    joined = _with_flight(_per_key(fact, "flight_id"), dim_flights, *ROUTE)
    return _rollup(joined, *ROUTE)


def revenue_by_airline_month(fact: DataFrame, dim_flights: DataFrame) -> DataFrame:
    monthly = fact.withColumn("month", F.trunc("booking_date", "month"))
    joined = _with_flight(_per_key(monthly, "flight_id", "month"), dim_flights, "airline")
    return _rollup(joined, "airline", "month").select("airline", "month", "n_bookings", "revenue")


def daily_revenue(fact: DataFrame) -> DataFrame:
    return _rollup(_per_key(fact, "booking_date"), "booking_date")


def revenue_by_nationality(fact: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    per_passenger = _per_key(fact, "passenger_id")
    joined = per_passenger.join(dim_passengers.select("passenger_id", "nationality"), "passenger_id", "left")
    return joined.groupBy("nationality").agg(
        F.sum("__n").alias("n_bookings"),
        F.count("passenger_id").alias("n_passengers"),
        F.sum("__rev").cast("double").alias("revenue"),
    )


def top_passengers_by_revenue(fact: DataFrame, dim_passengers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` passengers with the most revenue, ties by passenger_id."""
    per_passenger = _per_key(fact.where(F.col("passenger_id").isNotNull()), "passenger_id")
    per_passenger = per_passenger.select(
        "passenger_id", F.col("__n").alias("n_bookings"), F.col("__rev").cast("double").alias("revenue")
    ).where(F.col("revenue").isNotNull())
    top = per_passenger.orderBy(F.desc("revenue"), F.asc("passenger_id")).limit(n)
    # The top list is bounded by n, so its ids can be broadcast to cut the dimension down.
    names = dim_passengers.select("passenger_id", "name").join(
        F.broadcast(top.select("passenger_id")), "passenger_id", "left_semi"
    )
    ranked = top.join(names, "passenger_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("passenger_id"))).cast("int")
    )
    return ranked.select("rank", "passenger_id", "name", "n_bookings", "revenue")


def bookings_star(fact: DataFrame, dim_flights: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    """Each current booking with its flight and passenger attributes (left joins;
    dimensions are unique on their keys, so no booking is repeated)."""
    j = fact.join(dim_flights, "flight_id", "left").join(dim_passengers, "passenger_id", "left")
    return j.select(
        "booking_id", "booking_date", "amount", "flight_id", "airline", "origin", "destination",
        "flight_date", "passenger_id", "name", "gender", "nationality",
    )


def orphan_bookings(fact: DataFrame, dim_flights: DataFrame, dim_passengers: DataFrame) -> DataFrame:
    flights = dim_flights.select("flight_id", F.lit(True).alias("__f"))
    passengers = dim_passengers.select("passenger_id", F.lit(True).alias("__p"))
    j = fact.select("booking_id", "flight_id", "passenger_id")
    j = j.join(flights, "flight_id", "left").join(passengers, "passenger_id", "left")
    j = j.select(
        "booking_id", "flight_id", "passenger_id",
        F.col("__f").isNull().alias("missing_flight"),
        F.col("__p").isNull().alias("missing_passenger"),
    )
    return j.where(F.col("missing_flight") | F.col("missing_passenger"))


def invalid_route_flights(dim_flights: DataFrame) -> DataFrame:
    valid = F.coalesce(F.col("origin") != F.col("destination"), F.lit(False))
    reason = F.when(F.col("origin").isNull() | F.col("destination").isNull(), "missing_city").otherwise("same_city")
    return dim_flights.where(~valid).withColumn("reason", reason)


def negative_amount_bookings(fact: DataFrame) -> DataFrame:
    return fact.where(~F.coalesce(F.col("amount") >= 0, F.lit(False))).select(
        "booking_id", "flight_id", "passenger_id", "booking_date", "amount"
    )


def flight_booking_load(fact: DataFrame, dim_flights: DataFrame) -> DataFrame:
    per_flight = _per_key(fact.where(F.col("flight_id").isNotNull()), "flight_id")
    dim_ids = dim_flights.select("flight_id", F.lit(True).alias("in_dim"))
    j = dim_ids.join(per_flight, "flight_id", "full")
    return j.select(
        "flight_id",
        F.coalesce("in_dim", F.lit(False)).alias("in_dim"),
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("n_bookings"),
        F.col("__rev").cast("double").alias("revenue"),
    )


def airline_route_network(dim_flights: DataFrame) -> DataFrame:
    valid_route = F.col("origin").isNotNull() & F.col("destination").isNotNull() & (
        F.col("origin") != F.col("destination")
    )
    return dim_flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_distinct(F.when(valid_route, F.struct(*ROUTE))).alias("n_routes"),
        F.size(F.array_union(F.collect_set("origin"), F.collect_set("destination"))).cast("bigint").alias("n_cities"),
    )


def amount_percentiles_by_airline(fact: DataFrame, dim_flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 per airline; rank error at most n/accuracy, exact
    for groups smaller than ``accuracy``."""
    j = fact.select("flight_id", "amount").join(dim_flights.select("flight_id", "airline"), "flight_id", "left")
    agg = j.groupBy("airline").agg(
        F.count("amount").alias("n_amounts"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("__p"),
    )
    return agg.where(F.col("n_amounts") > 0).select(
        "airline", "n_amounts",
        F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"), F.col("__p")[2].alias("p99"),
    )


def distinct_passengers_by_airline(fact: DataFrame, dim_flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact bookings and an HLL estimate of distinct passengers per airline.

    Sketches are built per flight before the join and merged per airline, so
    the join sees one row per flight instead of one per booking.
    """
    per_flight = fact.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.hll_sketch_agg("passenger_id", lg_config_k).alias("__s"),
    )
    j = _with_flight(per_flight, dim_flights, "airline")
    agg = j.groupBy("airline").agg(
        F.sum("__n").alias("n_bookings"),
        F.hll_union_agg("__s", True).alias("__s"),
    )
    return agg.select("airline", "n_bookings", F.hll_sketch_estimate("__s").cast("double").alias("n_passengers_est"))


def top_routes(fact: DataFrame, dim_flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes holding at least ``share`` of current bookings, in one pass over the fact.

    Counts are combined per flight map-side and rolled up per route; the total
    is a scalar subquery over the same per-flight aggregate (Spark reuses its
    shuffle), so the fact is scanned once and no step gathers all routes into
    one task. The reported counts are exact.
    """
    per_flight = fact.groupBy("flight_id").agg(F.count(F.lit(1)).alias("__n"))
    total = per_flight.select(F.sum("__n")).scalar()
    per_route = _with_flight(per_flight, dim_flights, *ROUTE).groupBy(*ROUTE).agg(F.sum("__n").alias("__n"))
    hot = per_route.where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("__n") >= total * share)
    )
    return hot.select(*ROUTE, F.col("__n").cast("double").alias("est_bookings"))


def daily_snapshot(history: DataFrame, start_col: str = "__START_AT", end_col: str = "__END_AT") -> DataFrame:
    """Current bookings and revenue as they stood at the end of every day.

    A version counts for day D when it is valid at D's end (the next midnight
    t): start < t <= end, so a change at midnight belongs to the new day. Instead of joining every day to every version (a
    range join), each version adds +1 and its amount from its first such day
    and subtracts them after its last one; per-day deltas are combined
    map-side and a running sum over the (few) days yields the snapshot. Days
    run from the first to the last change, gaps included.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    first_day = F.date_trunc("day", start_col)
    stop_day = F.date_trunc("day", end_col)
    amount = cents("amount")
    plus = history.select(first_day.alias("day"), F.lit(1).alias("n"), amount.alias("rev"),
                          F.col("amount").isNotNull().cast("int").alias("k"))
    minus = history.where(F.col(end_col).isNotNull()).select(
        stop_day.alias("day"), F.lit(-1).alias("n"), (-amount).alias("rev"),
        (-F.col("amount").isNotNull().cast("int")).alias("k"))
    deltas = plus.unionByName(minus).groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("rev").alias("rev"), F.sum("k").alias("k"))
    bounds = history.agg(F.min(first_day).alias("lo"), F.max(F.greatest(first_day, stop_day)).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", one_day)).alias("day"))
    filled = days.join(deltas, "day", "left").fillna(0, ["n", "k"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.select(
        F.to_date("day").alias("snapshot_date"),
        F.sum("n").over(running).alias("n_bookings"),
        F.sum(F.coalesce("rev", F.lit(0).cast("decimal(38,2)"))).over(running).alias("__rev"),
        F.sum("k").over(running).alias("__k"),
    )
    return out.select("snapshot_date", "n_bookings",
                      F.when(F.col("__k") > 0, F.col("__rev")).cast("double").alias("revenue"))


def booking_curve(fact: DataFrame, dim_flights: DataFrame) -> DataFrame:
    """Bookings and revenue per airline, accumulated from the earliest booking day
    before departure to the latest. Bookings without a date or a known flight are left out."""
    per_day = _per_key(fact.where("booking_date IS NOT NULL"), "flight_id", "booking_date")
    flown = per_day.join(dim_flights.select("flight_id", "airline", "flight_date"), "flight_id")
    daily = flown.groupBy("airline", F.datediff("flight_date", "booking_date").alias("days_before")).agg(
        F.sum("__n").alias("n_bookings"), F.sum("__rev").alias("__rev"))
    so_far = Window.partitionBy("airline").orderBy(F.desc("days_before")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("airline", "days_before", "n_bookings", F.sum("n_bookings").over(so_far).alias("cum_bookings"),
                        F.sum("__rev").over(so_far).cast("double").alias("cum_revenue"))


def revenue_bridge(history: DataFrame, dim_flights: DataFrame, opening: Column, closing: Column) -> DataFrame:
    """Each airline's revenue at two instants and what lies between: new bookings,
    changed amounts, and bookings moved from or to another airline.

    Both states of a booking come from one aggregation over the history. Amounts are
    summed per pair of flights before the airlines are looked up.
    """
    def state(t: Column) -> Column:
        valid = (F.col("__START_AT") <= t) & (F.col("__END_AT").isNull() | (t < F.col("__END_AT")))
        amount = F.coalesce(cents("amount"), F.lit(0).cast("decimal(38,2)"))
        return F.max(F.when(valid, F.struct("flight_id", amount.alias("amount"))))

    both = history.groupBy("booking_id").agg(state(opening).alias("a"), state(closing).alias("b")).where(
        "a IS NOT NULL OR b IS NOT NULL")
    pairs = both.groupBy(F.col("a.flight_id").alias("from_id"), F.col("b.flight_id").alias("to_id"),
                         F.col("a").isNotNull().alias("had"), F.col("b").isNotNull().alias("has")).agg(
        F.sum("a.amount").alias("before"), F.sum("b.amount").alias("after"))
    for side in ("from", "to"):
        names = dim_flights.select(F.col("flight_id").alias(f"{side}_id"), F.col("airline").alias(f"{side}_airline"))
        pairs = pairs.join(names, f"{side}_id", "left")
    same = F.col("had") & F.col("has") & F.col("from_airline").eqNullSafe(F.col("to_airline"))
    before, after = F.col("before"), F.col("after")
    parts = {  # column: its amount for the airline left, and for the airline reached
        "opening": (before, None),
        "new_bookings": (None, F.when(~F.col("had"), after)),
        "repriced": (F.when(same, -before), F.when(same, after)),
        "moved_in": (None, F.when(F.col("had") & ~same, after)),
        "moved_out": (F.when(F.col("has") & ~same, -before), None),
        "closing": (None, after),
    }

    def entry(side: int) -> Column:
        values = [F.coalesce(v[side] if v[side] is not None else F.lit(None), F.lit(0)).cast("decimal(38,2)").alias(c)
                  for c, v in parts.items()]
        return F.struct(F.col(("from_airline", "to_airline")[side]).alias("airline"), *values)

    entries = F.array_compact(F.array(F.when(F.col("had"), entry(0)), F.when(F.col("has"), entry(1))))
    return pairs.select(F.inline(entries)).groupBy("airline").agg(
        *[F.sum(c).cast("double").alias(c) for c in parts])


def revenue_by_tier_at_booking(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Current bookings and revenue per loyalty tier held when the booking first came in.

    ``bookings`` and ``passengers`` are histories. Bookings are summed per passenger and
    arrival time first, so a passenger with very many bookings joins few rows.
    """
    now = F.max(F.when(F.col("__END_AT").isNull(), F.struct("passenger_id", "amount")))
    first_seen = bookings.groupBy("booking_id").agg(F.min("__START_AT").alias("seen"), now.alias("b"))
    sums = _per_key(first_seen.select("seen", "b.*"), "passenger_id", "seen")
    tiers = passengers.select(F.col("passenger_id").alias("holder"), "loyalty_tier", "__START_AT", "__END_AT")
    held = (F.col("passenger_id") == F.col("holder")) & (F.col("__START_AT") <= F.col("seen")) & (
        F.col("__END_AT").isNull() | (F.col("seen") < F.col("__END_AT")))
    return _rollup(sums.join(tiers, held, "left"), "loyalty_tier")
