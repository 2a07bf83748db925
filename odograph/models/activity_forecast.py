"""Forecast the number of active vehicles per customer."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from odograph.functions.columns import zero_if_null
from odograph.functions.times import date_from_key, date_key
from odograph.operators.cleaning import drop_incomplete_rows
from odograph.operators.dimensions import attach_vehicle_details
from odograph.operators.fleet_reports import is_active
from odograph.scratch import materialize

# Prior strength: a customer's own weekday pattern gets 50% weight at this many expected vehicle-days.
_PRIOR_VEHICLE_DAYS = 40


def forecast_active_vehicles(
    daily: DataFrame, fleet: DataFrame, start_date: date, horizon_days: int = 3
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, using only earlier observed dates.

    The forecast is the customer's daily mean (also returned as the baseline) times a weekday
    seasonality factor. The customer's own factor is shrunk towards the fleet-wide one, more
    strongly for customers with less data. Actual counts are included where available.
    """
    vehicle_days = attach_vehicle_details(daily, fleet, "customer_id").withColumn(
        "day", date_from_key("date_id")
    )
    active_counts = vehicle_days.groupBy(
        "customer_id", "day", F.weekday("day").alias("weekday")
    ).agg(count_if(is_active() & col("customer_id").isNotNull()).alias("active"))
    active_counts = materialize(active_counts, "active-vehicles")
    history = active_counts.filter(col("day") < start_date)
    # Collects at most seven rows: the observed date count and active vehicle-days per weekday.
    weekday_stats = (
        history.groupBy("weekday").agg(count_distinct("day"), F.sum("active")).collect()
    )
    observed_days = sum(num_days for _, num_days, _ in weekday_stats) or 1
    fleet_mean = sum(active for _, _, active in weekday_stats) / observed_days or 1.0
    seasonality = {
        weekday: (num_days, active / num_days / fleet_mean)
        for weekday, num_days, active in weekday_stats
    }

    def build_horizon_entry(day: date) -> Column:
        num_days, factor = seasonality.get(day.weekday(), (0, 1.0))
        fields = {
            "day": day,
            "weekday": day.weekday(),
            "dates": num_days,
            "factor": factor,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    horizon = array(
        *(
            build_horizon_entry(start_date + timedelta(offset))
            for offset in range(horizon_days)
        )
    )
    customer_weekday_totals = history.groupBy("customer_id", "weekday").agg(
        F.sum("active").alias("seen")
    )
    seasonal_baseline = col("baseline_vehicles") * col("factor")
    correction = (coalesce("seen", lit(0)) + _PRIOR_VEHICLE_DAYS) / (
        seasonal_baseline * col("dates") + _PRIOR_VEHICLE_DAYS
    )
    actuals = active_counts.select(
        "customer_id", "day", col("active").alias("actual_vehicles")
    )
    return (
        drop_incomplete_rows(history, ["customer_id"])
        .groupBy("customer_id")
        .agg((F.sum("active") / observed_days).alias("baseline_vehicles"))
        .filter(col("baseline_vehicles") > 0)
        .select("*", inline(horizon))
        .join(customer_weekday_totals, ["customer_id", "weekday"], "left")
        .join(actuals, ["customer_id", "day"], "left")
        .select(
            "customer_id",
            date_key("day").alias("date_id"),
            *zero_if_null("actual_vehicles"),
            "baseline_vehicles",
            (seasonal_baseline * correction).alias("forecast_vehicles"),
        )
    )
