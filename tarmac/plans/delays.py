"""Reports on delay distributions by carrier, airport and route."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    DELAY_COLUMNS,
    FLIGHT_DATE_COLUMNS,
    FLIGHT_KEY,
    LATE_THRESHOLD_MINUTES,
    ROUTE_MONTH_KEY,
)
from tarmac.functions.numbers import try_make_date
from tarmac.operators.groups import (
    top_n_per_group,
    max_per_group,
    list_values,
    paginate_values,
)
from tarmac.operators.joins import join_lookup
from tarmac.operators.quantiles import Quantile, approximate_quantiles, exact_quantiles
from tarmac.operators.streaks import with_streaks
from tarmac.plans.inputs import flight_records
from tarmac.plans.summaries import DELAY_MEDIANS

_ARRIVAL_MEDIAN = {"median_arr": Quantile("arr_delay")}
_MINUTES_PER_DAY = 1440


def carrier_year_punctuality(spark: SparkSession, source: str) -> DataFrame:
    """Report each carrier's yearly flight count, mean arrival delay, and late and cancelled rates."""
    n, n_observed = F.count("*"), F.count("arr_delay")
    n_late = F.count_if(F.col("arr_delay") >= LATE_THRESHOLD_MINUTES)
    return (
        flight_records(spark, source)
        .groupBy("unique_carrier", "year")
        .agg(
            n.alias("n"),
            n_observed.alias("n_observed"),
            F.avg("arr_delay").alias("mean_arr_delay"),
            F.try_divide(100 * n_late, n_observed).alias("pct_late"),
            (100 * F.count_if(F.col("cancelled") == 1) / n).alias("pct_cancelled"),
        )
    )


def origin_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact quartiles and upper percentiles of departure delay per origin."""
    quantile_specs = {
        f"p{pct}": Quantile("dep_delay", pct / 100) for pct in (25, 50, 75, 95, 99)
    }
    quantiles = exact_quantiles(
        flight_records(spark, source), ["origin"], quantile_specs
    )
    return quantiles.select(
        "origin", F.col("n_dep_delay").alias("n_observed"), *quantile_specs
    )


def approx_route_medians(
    spark: SparkSession, source: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the median delays per carrier, month and route using fixed-size sketches."""
    records = flight_records(spark, source)
    medians = approximate_quantiles(records, ROUTE_MONTH_KEY, DELAY_MEDIANS, rank_error)
    return medians.withColumnsRenamed({"n_arr_delay": "n_arr", "n_dep_delay": "n_dep"})


def worst_routes_by_median(
    spark: SparkSession, source: str, places: int = 5, min_flights: int = 10
) -> DataFrame:
    """List each carrier's routes with the highest median arrival delay.

    Routes with fewer than `min_flights` arrivals are excluded. Ties rank the busier route first.
    """
    route_key = ["unique_carrier", "origin", "dest"]
    arrivals = flight_records(spark, source).dropna(subset=[*route_key, "arr_delay"])
    medians = exact_quantiles(arrivals, route_key, _ARRIVAL_MEDIAN).filter(
        F.col("n") >= min_flights
    )
    order_cols = [F.desc("median_arr"), F.desc("n"), "origin", "dest"]
    ranked = top_n_per_group(medians, ["unique_carrier"], order_cols, places)
    return ranked.select("unique_carrier", "place", "origin", "dest", "n", "median_arr")


def excess_over_route_median(spark: SparkSession, source: str) -> DataFrame:
    """Compare each flight's arrival delay with the median for its carrier, month and route."""
    flights = flight_records(spark, source).select(*FLIGHT_KEY, "arr_delay")
    medians = exact_quantiles(flights, ROUTE_MONTH_KEY, _ARRIVAL_MEDIAN)
    joined = join_lookup(
        flights, medians.select(*ROUTE_MONTH_KEY, "median_arr"), ROUTE_MONTH_KEY
    )
    return joined.withColumn("excess", F.col("arr_delay") - F.col("median_arr"))


def aircraft_knock_on_delays(
    spark: SparkSession, source: str, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Track how delays propagate across each aircraft's consecutive legs.

    A leg is an aircraft's scheduled departure, deduplicated by taking the maximum reported delays.
    It has a knock-on delay if it departs late and is scheduled less than a day after a previous leg
    that arrived late. `chain_length` counts consecutive legs with a knock-on delay. Flights without
    a tail number, a departure delay, or a valid date and time are excluded.
    """
    dep_time = F.col("crs_dep_time")
    date = try_make_date(*map(F.col, FLIGHT_DATE_COLUMNS)).alias("flight_date")
    is_valid = (
        (F.col("tail_num") != "") & dep_time.between(0, 2400) & (dep_time % 100 < 60)
    )
    day_start_minute = F.unix_date("flight_date").cast("long") * _MINUTES_PER_DAY
    flights = (
        flight_records(spark, source)
        .filter(is_valid & F.isnotnull("dep_delay") & F.isnotnull(date))
        .select("tail_num", "year", date, dep_time, *DELAY_COLUMNS)
    )
    order_cols = ["flight_date", "crs_dep_time"]
    legs = max_per_group(flights, ["tail_num", "year"], order_cols, DELAY_COLUMNS)
    legs = legs.withColumn(
        "minute", day_start_minute + F.floor(dep_time / 100) * 60 + dep_time % 100
    )

    def has_knock_on_delay(prev_leg: Column, leg: Column) -> Column:
        both_late = (leg.dep_delay >= late_minutes) & (
            prev_leg.arr_delay >= late_minutes
        )
        return both_late & (leg.minute - prev_leg.minute < _MINUTES_PER_DAY)

    return with_streaks(
        legs, ["tail_num"], "year", order_cols, has_knock_on_delay
    ).select(
        "tail_num",
        *order_cols,
        "dep_delay",
        "arr_delay",
        F.col("previous.arr_delay").alias("prev_arr_delay"),
        (F.col("minute") - F.col("previous.minute")).alias("gap_minutes"),
        F.col("streak").alias("chain_length"),
    )


def group_delay_values(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate the sorted delay pairs per carrier, month and route, e.g. `-4:0,12:NA`.

    Each group yields a single unbounded string. `group_delay_pages` scales to groups of any size.
    """
    grouped = list_values(flight_records(spark, source), ROUTE_MONTH_KEY, DELAY_COLUMNS)
    return grouped.withColumnRenamed("values", "delays")


def group_delay_pages(
    spark: SparkSession, source: str, page_size: int = 1000
) -> DataFrame:
    """Paginate the delay pairs per carrier, month and route, with up to `page_size` per page."""
    pages = paginate_values(
        flight_records(spark, source), ROUTE_MONTH_KEY, DELAY_COLUMNS, page_size
    )
    return pages.withColumnRenamed("values", "delays")
