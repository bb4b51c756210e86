"""Flight punctuality workload.

Each query is a function of ``(spark, sf_dir)`` reading the flights table of a
data set folder, plus a parameterised ``DataFrame -> DataFrame`` core so the
same logic runs on any conforming flights DataFrame.  Year filters are written
as date ranges so they reach the Parquet scan; every aggregate is a hash
aggregate with a map-side partial step, so a skewed carrier or airport only
ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn import tables
from cairn.functions.dates import iso_weekday, year_range
from cairn.operators.topk import top_k

CARRIER = "IATA_CODE_Reporting_Airline"
# States left out of the reliability ranking: Alaska, Hawaii, Puerto Rico, Virgin Islands.
NON_CONTIGUOUS_STATES = ["AK", "HI", "PR", "VI"]


def delayed(threshold: int = 10):
    """1 for a departure delayed over ``threshold`` minutes; NULL delay counts as on time."""
    return F.when(F.col("DepDelay") > threshold, 1).otherwise(0)


def _flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.flights(spark, sf_dir)


# --- core transformations -------------------------------------------------

def avg_monthly(df: DataFrame, where=None, name: str = "avg_flights") -> DataFrame:
    """Mean number of flights over the (year, month) pairs that have flights."""
    if where is not None:
        df = df.where(where)
    per_month = df.groupBy(F.year("FlightDate").alias("y"), F.month("FlightDate").alias("m")).count()
    return per_month.agg(F.avg("count").cast("double").alias(name))


def count_by_weekday(df: DataFrame, where=None, name: str = "c") -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.groupBy(iso_weekday("FlightDate").alias("DayOfWeek")).agg(F.count(F.lit(1)).alias(name))


def delay_pct_join(df: DataFrame, year_from: int | None, year_to: int | None) -> DataFrame:
    """Delayed and total flights per carrier as two aggregates, inner-joined on carrier."""
    scoped = df.where(year_range("FlightDate", year_from, year_to)).select(
        F.col(CARRIER).alias("Carrier"), "DepDelay")
    late = scoped.where(F.col("DepDelay") > 10).groupBy("Carrier").agg(F.count(F.lit(1)).alias("c"))
    total = scoped.groupBy("Carrier").agg(F.count(F.lit(1)).alias("c2"))
    return (late.join(total, "Carrier", "inner")
            .select("Carrier", "c", "c2", (F.col("c") * 100 / F.col("c2")).cast("double").alias("c3")))


def delay_pct(df: DataFrame, year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """One-pass percentage of delayed departures per carrier; carriers at 0 stay."""
    return (df.where(year_range("FlightDate", year_from, year_to))
            .groupBy(F.col(CARRIER).alias("Carrier"))
            .agg((F.avg(delayed()) * 100).cast("double").alias("c3")))


def yearly_delay_join(df: DataFrame) -> DataFrame:
    year = F.year("FlightDate").alias("Year")
    late = df.where(F.col("DepDelay") > 10).groupBy(year).agg(F.count(F.lit(1)).alias("c1"))
    total = df.groupBy(F.year("FlightDate").alias("Year")).agg(F.count(F.lit(1)).alias("c2"))
    return late.join(total, "Year", "inner").select(
        "Year", (F.col("c1") * 100 / F.col("c2")).cast("double").alias("pct"))


def yearly_delay(df: DataFrame) -> DataFrame:
    return df.groupBy(F.year("FlightDate").alias("Year")).agg(
        (F.avg(delayed()) * 100).cast("double").alias("pct"))


def connected_cities(df: DataFrame, year_from: int | None, year_to: int | None, k: int) -> DataFrame:
    """Destinations reached from the most distinct origin cities.

    The distinct count plans as a (dest, origin) dedupe followed by a count per
    dest, both with partial aggregation.
    """
    per_dest = (df.where(year_range("FlightDate", year_from, year_to))
                .groupBy("DestCityName").agg(F.count_distinct("OriginCityName").alias("u")))
    return top_k(per_dest, k, [F.desc("u"), F.asc("DestCityName")])


def carrier_reliability(df: DataFrame, min_flights: int = 100_000, before: str = "2010-01-01",
                        min_last_year: int = 1990, late_minutes: int = 30) -> DataFrame:
    """Share of arrivals over ``late_minutes`` late for large carriers on weekdays."""
    scoped = df.where(
        (F.col("FlightDate") < F.lit(before).cast("date"))
        & ~F.col("DayOfWeek").isin(6, 7)
        & ~F.col("OriginState").isin(NON_CONTIGUOUS_STATES)
        & ~F.col("DestState").isin(NON_CONTIGUOUS_STATES))
    per = scoped.groupBy(F.col(CARRIER).alias("Carrier")).agg(
        F.min(F.year("FlightDate")).alias("min_year"),
        F.max(F.year("FlightDate")).alias("max_year"),
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("ArrDelayMinutes") > late_minutes).alias("flights_delayed"))
    per = per.where((F.col("cnt") > min_flights) & (F.col("max_year") > min_last_year))
    out = per.select("min_year", "max_year", "Carrier", "cnt", "flights_delayed",
                     F.bround(F.col("flights_delayed") / F.col("cnt"), 2).cast("double").alias("rate"))
    return top_k(out, 1000, [F.desc("rate"), F.asc("Carrier")])


def top_counts(df: DataFrame, keys: list[str], k: int, name: str = "c", where=None) -> DataFrame:
    if where is not None:
        df = df.where(where)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return top_k(counted, k, [F.desc(name)] + [F.asc(c) for c in keys])


# --- the shipped queries --------------------------------------------------

def flights_avg_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return avg_monthly(_flights(spark, sf_dir))


def flights_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_by_weekday(_flights(spark, sf_dir))


def flights_delays_by_weekday(spark: SparkSession, sf_dir: str, year_from: int = 2000,
                              year_to: int = 2008) -> DataFrame:
    return count_by_weekday(_flights(spark, sf_dir),
                            (F.col("DepDelay") > 10) & year_range("FlightDate", year_from, year_to))


def flights_delays_by_origin(spark: SparkSession, sf_dir: str, year_from: int = 2000,
                             year_to: int = 2008, k: int = 10) -> DataFrame:
    return top_counts(_flights(spark, sf_dir), ["Origin"], k,
                      where=(F.col("DepDelay") > 10) & year_range("FlightDate", year_from, year_to))


def flights_delays_by_carrier(spark: SparkSession, sf_dir: str, year: int = 2007) -> DataFrame:
    df = _flights(spark, sf_dir).where((F.col("DepDelay") > 10) & year_range("FlightDate", year, year))
    return df.groupBy(F.col(CARRIER).alias("Carrier")).agg(F.count(F.lit(1)).alias("c"))


def flights_delay_pct_join(spark: SparkSession, sf_dir: str, year_from: int = 2000,
                           year_to: int = 2008) -> DataFrame:
    return delay_pct_join(_flights(spark, sf_dir), year_from, year_to)


def flights_delay_pct(spark: SparkSession, sf_dir: str, year_from: int | None = None,
                      year_to: int | None = None) -> DataFrame:
    return delay_pct(_flights(spark, sf_dir), year_from, year_to)


def flights_yearly_delay_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    return yearly_delay_join(_flights(spark, sf_dir))


def flights_yearly_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    return yearly_delay(_flights(spark, sf_dir))


def flights_connected_cities(spark: SparkSession, sf_dir: str, year_from: int | None = 2000,
                             year_to: int | None = 2010, k: int = 10) -> DataFrame:
    return connected_cities(_flights(spark, sf_dir), year_from, year_to, k)


def flights_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _flights(spark, sf_dir).groupBy(F.year("FlightDate").alias("Year")).agg(
        F.count(F.lit(1)).alias("c1"))


def flights_carrier_reliability(spark: SparkSession, sf_dir: str, min_flights: int = 100_000) -> DataFrame:
    """Small data sets need a smaller ``min_flights``."""
    return carrier_reliability(_flights(spark, sf_dir), min_flights)


def flights_avg_monthly_delayed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return avg_monthly(_flights(spark, sf_dir), F.col("DepDel15") == 1, "avg_delayed")


def flights_top_routes(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    return top_counts(_flights(spark, sf_dir), ["OriginCityName", "DestCityName"], k)


def flights_top_origins(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    return top_counts(_flights(spark, sf_dir), ["OriginCityName"], k)


def delay_causes(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Minutes of delay by cause for every airline and year, with the airline's name and
    each cause's share of the minutes.  Unknown airline codes stay, without a name."""
    columns = {"carrier": "CarrierDelay", "weather": "WeatherDelay", "nas": "NASDelay",
               "security": "SecurityDelay", "late_aircraft": "LateAircraftDelay"}
    keys = [F.year("FlightDate").alias("Year"), F.col("Reporting_Airline")]
    late = F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(c).cast("long").alias("m"))
                     for cause, c in columns.items()])
    found = (df.select(*keys, F.inline(late)).where("m > 0").groupBy("Year", "Reporting_Airline", "cause")
             .agg(F.count("*").alias("flights"), F.sum("m").alias("minutes")))
    total = F.sum("minutes").over(Window.partitionBy("Year", "Reporting_Airline"))
    names = carriers.select(F.col("code").alias("Reporting_Airline"), "name")
    return (found.withColumn("share", 100.0 * F.col("minutes") / total).join(names, "Reporting_Airline", "left")
            .select("Year", "Reporting_Airline", "cause", "name", "flights", "minutes", "share"))


def flights_delay_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return delay_causes(_flights(spark, sf_dir), tables.read_table(spark, sf_dir, "carriers"))
