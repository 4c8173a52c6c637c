"""Operations planning: battery swaps, arrival delays, rider retention, scooter
moves, demand forecasts and a clean ride table.

Facts are aggregated on their own keys before any join. Windows run over
aggregates of at most days x zones or weeks x markets rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import DateLike, as_date, utc_date, week_start

LOW_BATTERY_PCT = 20


def battery_health_by_model(scooter_status: DataFrame, scooters: DataFrame) -> DataFrame:
    """Mean battery reading and share of low readings per model and Monday week.

    Snapshots without a reading count in neither; scooters without a known
    model are left out.
    """
    low = F.count_if(F.col("battery_pct") < LOW_BATTERY_PCT)
    per_scooter = scooter_status.groupBy(
        "scooter_id", week_start("snapshot_date").alias("week_start")
    ).agg(F.count("battery_pct").alias("n"), F.sum("battery_pct").alias("s"), low.alias("low"))
    return (
        per_scooter.join(scooters.select("scooter_id", "model"), "scooter_id")
        .groupBy("model", "week_start")
        .agg(
            F.sum("n").alias("readings"),
            F.try_divide(F.sum("s"), F.sum("n")).alias("avg_battery_pct"),
            F.try_divide(F.sum("low"), F.sum("n")).alias("low_battery_share"),
        )
    )


def late_arrival_profile(rides: DataFrame, scooter_status: DataFrame) -> DataFrame:
    """Shares of records that land 1, 2-3, 4-7 and 8 or more days after their date.

    Per fact and market; every delivered row counts. The shares tell how far back
    daily refreshes must reach.
    """

    def arrivals(df: DataFrame, table: str, day: str) -> DataFrame:
        late = F.datediff(utc_date("ingested_at"), F.col(day)).alias("late")
        return df.select(F.lit(table).alias("table_name"), "market_id", late)

    def share(low: int, high: int | None, name: str):
        hit = (F.col("late") >= low) & (F.col("late") <= high if high else F.lit(True))
        return (F.count_if(hit) / F.count(F.lit(1))).alias(name)

    both = arrivals(rides, "rides", "ride_date").unionByName(
        arrivals(scooter_status, "scooter_status", "snapshot_date")
    )
    return both.groupBy("table_name", "market_id").agg(
        F.count(F.lit(1)).alias("records"),
        share(1, 1, "share_1_day"),
        share(2, 3, "share_2_3_days"),
        share(4, 7, "share_4_7_days"),
        share(8, None, "share_8_plus_days"),
    )


def rider_cohort_retention(rides: DataFrame, markets: DataFrame) -> DataFrame:
    """Share of the riders who began in a week that ride in each later week.

    A rider belongs to one cohort per market, that of the first ride there.
    """
    weeks = (
        rides.filter(F.col("user_id").isNotNull())
        .select("market_id", "user_id", week_start("ride_date").alias("week"))
        .distinct()
    )
    first = F.min("week").over(Window.partitionBy("market_id", "user_id"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since_first")
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("market_id", "cohort_week", since)
        .agg(F.count(F.lit(1)).alias("active_riders"))
    )
    # All riders of a cohort ride in its first week.
    size = F.max(F.when(F.col("weeks_since_first") == 0, F.col("active_riders"))).over(
        Window.partitionBy("market_id", "cohort_week")
    )
    return (
        active.withColumn("cohort_riders", size)
        .join(markets.select("market_id", "city"), "market_id")
        .select(
            "market_id", "city", "cohort_week", "weeks_since_first", "cohort_riders", "active_riders",
            (F.col("active_riders") / F.col("cohort_riders")).alias("retention"),
        )
    )


def rebalancing_move_plan(rides: DataFrame, scooter_status: DataFrame) -> DataFrame:
    """How many idle scooters each zone should give up or receive each day.

    A market's idle scooters are shared out in proportion to the rides that start
    in its zones. Whole parts come first; the rest goes to the largest fractions, ties to
    the lower zone id. Integer arithmetic keeps the shares exact.
    """
    place = F.struct("market_id", "zone_id", "status")
    last = scooter_status.groupBy(F.col("snapshot_date").alias("plan_date"), "scooter_id").agg(
        F.max_by(place, "snapshot_at").alias("last")
    )
    key = ["plan_date", "market_id", "zone_id"]
    idle = (
        last.filter(F.col("last.status") == "available")
        .groupBy("plan_date", "last.market_id", "last.zone_id")
        .agg(F.count(F.lit(1)).alias("idle_scooters"))
    )
    demand = rides.groupBy(
        F.col("ride_date").alias("plan_date"), "market_id", F.col("start_zone_id").alias("zone_id")
    ).agg(F.count(F.lit(1)).alias("daily_rides"))
    market = Window.partitionBy("plan_date", "market_id")
    zones = (
        idle.join(demand, key, "full")
        .fillna(0, ["idle_scooters", "daily_rides"])
        .withColumn("_idle", F.sum("idle_scooters").over(market))
        .withColumn("_rides", F.sum("daily_rides").over(market))
        .withColumn("_whole", F.expr("if(_rides = 0, idle_scooters, _idle * daily_rides div _rides)"))
        .withColumn("_part", F.expr("if(_rides = 0, 0, _idle * daily_rides % _rides)"))
    )
    rank = F.row_number().over(market.orderBy(F.desc("_part"), "zone_id"))
    spare = F.col("_idle") - F.sum("_whole").over(market)
    target = (F.col("_whole") + F.when(rank <= spare, 1).otherwise(0)).alias("target_scooters")
    return zones.select(*key, "idle_scooters", "daily_rides", target).withColumn(
        "scooters_to_move", F.col("target_scooters") - F.col("idle_scooters")
    )


def zone_demand_forecast(
    rides: DataFrame, zones: DataFrame, last_day: DateLike, days: int = 7, weeks: int = 6
) -> DataFrame:
    """Expected rides per zone for the days after ``last_day``, beside the actual ones.

    The forecast is the zone's mean over the same weekday of the last ``weeks`` weeks;
    days without rides count as 0. No ride after ``last_day`` enters it.
    """
    last = as_date(last_day)
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    wanted = zones.select("zone_id", F.explode(ahead).alias("forecast_date"))
    counts = (
        rides.filter(F.col("ride_date").between(
            last - dt.timedelta(days=7 * weeks - 1), last + dt.timedelta(days=days)
        ))
        .groupBy(F.col("start_zone_id").alias("zone_id"), "ride_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("ride_date") <= F.lit(last)
    same_weekday = F.explode(F.sequence(F.lit(1), F.lit(-(-days // 7) + weeks))).alias("k")
    past = (
        counts.filter(known)
        .select("zone_id", "n", "ride_date", same_weekday)
        .groupBy("zone_id", F.expr("date_add(ride_date, 7 * k)").alias("forecast_date"))
        .agg((F.sum("n") / weeks).alias("predicted_rides"))
    )
    actual = counts.filter(~known).select(
        "zone_id", F.col("ride_date").alias("forecast_date"), F.col("n").alias("actual_rides")
    )
    key = ["zone_id", "forecast_date"]
    return wanted.join(past, key, "left").join(actual, key, "left").select(
        *key,
        F.coalesce("predicted_rides", F.lit(0.0)).alias("predicted_rides"),
        F.coalesce("actual_rides", F.lit(0)).cast("long").alias("actual_rides"),
    )


def judge_rides(rides: DataFrame) -> DataFrame:
    """``rides`` with the ``reason`` to quarantine a row, null for clean rows.

    Of each ride the row that arrived last is judged by its fare; the others are
    surplus.
    """
    latest = F.row_number().over(Window.partitionBy("ride_id").orderBy(F.desc("ingested_at")))
    bad_fare = F.col("fare_usd").isNull() | (F.col("fare_usd") == 0)
    return rides.withColumn("_latest", latest).withColumn(
        "reason",
        F.when(F.col("_latest") > 1, "duplicate_rides").when(bad_fare, "null_or_zero_fares"),
    ).drop("_latest")


_SNAPSHOTS_PER_TASK = 300_000


def scooter_status_history(status: DataFrame) -> DataFrame:
    """Spells of successive snapshots with the same market, zone and status per scooter.

    ``valid_to`` is the start of the scooter's next spell, null for its latest. Repeated
    snapshots count once; a missing one does not end a spell.

    Snapshots are dealt out by scooter once, to as many tasks as their number asks for. They
    compress so well that tasks cut by size would each sort far too many.
    """
    tasks = max(status.sparkSession.sparkContext.defaultParallelism, status.count() // _SNAPSHOTS_PER_TASK + 1)
    in_time = Window.partitionBy("scooter_id").orderBy("snapshot_at")
    place = F.struct("market_id", "zone_id", "status")
    changed = (~F.lag(place).over(in_time).eqNullSafe(place)).cast("int")
    spells = (
        status.select("scooter_id", "snapshot_at", "market_id", "zone_id", "status")
        .repartition(tasks, "scooter_id")
        .dropDuplicates(["scooter_id", "snapshot_at"])
        .withColumn("_changed", changed)
        .withColumn("_spell", F.sum("_changed").over(in_time))
        .groupBy("scooter_id", "_spell", "market_id", "zone_id", "status")
        .agg(F.min("snapshot_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"))
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("scooter_id").orderBy("valid_from"))
    return spells.select(
        "scooter_id", "market_id", "zone_id", "status", "valid_from", next_start.alias("valid_to"), "snapshots"
    )


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Rides during which their scooter was on another ride as well, and on how many.

    Of each ride the row that arrived last counts. A ride that starts just when another ends does not
    overlap it. Rides that end before they start hold no time and are left out.

    Overlaps are counted, not listed: as many as the rides begun before this one's end, less those
    over by its start. Running counts are kept by day on top of each earlier day's total, so no task
    needs all rides of a scooter, and a faulty id on many rides costs no pairs.
    """
    columns = ["scooter_id", "market_id", "started_at", "ended_at", "fare_usd"]
    last = rides.groupBy("ride_id").agg(F.max_by(F.struct(*columns), "ingested_at").alias("ride"))
    last = last.filter("ride.ended_at >= ride.started_at")
    instant = F.col("ride.started_at") == F.col("ride.ended_at")
    event = F.explode(F.array(
        F.struct(F.unix_micros("ride.started_at").alias("at"), F.lit(1).alias("begins")),
        F.struct(F.unix_micros("ride.ended_at").alias("at"), F.lit(0).alias("begins")),
    ))
    events = last.select("ride_id", "ride", instant.alias("instant"), event.alias("event")).select(
        "ride_id", "ride", "instant", "event.*", F.col("ride.scooter_id").alias("scooter_id"),
        F.expr("event.at div 86400000000").alias("day"),
    )
    earlier_days = Window.partitionBy("scooter_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("scooter_id", "day").agg(
        F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("over")
    )
    days = days.select("scooter_id", "day", *[
        F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(c) for c in ("begun", "over")
    ])
    in_day = Window.partitionBy("scooter_id", "day").orderBy("at")
    begun = F.sum("begins").over(in_day.rangeBetween(Window.unboundedPreceding, -1))
    over = F.sum(1 - F.col("begins")).over(in_day.rangeBetween(Window.unboundedPreceding, 0))
    # Rides without duration at the same instant are over by each other's start, but never began before it.
    same = F.sum(F.when(F.col("instant"), F.col("begins")).otherwise(0)).over(in_day.rangeBetween(0, 0))
    counted = events.select(
        "*", F.coalesce(begun, F.lit(0)).alias("begun_today"), over.alias("over_today"), same.alias("same")
    ).join(days, ["scooter_id", "day"])
    share = F.when(
        F.col("begins") == 1,
        F.when(F.col("instant"), F.col("same")).otherwise(-1) - F.col("over") - F.col("over_today"),
    ).otherwise(F.col("begun") + F.col("begun_today"))
    return (
        counted.groupBy("ride_id")
        .agg(F.first("ride").alias("ride"), F.sum(share).alias("overlapping_rides"))
        .filter("overlapping_rides > 0")
        .select("ride_id", "ride.*", "overlapping_rides")
    )
