"""Retail clickstream workload: traffic profiles, sessions, funnels, sequences,
retention and peak concurrency.

Every query reads the whole hits table.  Aggregates are keyed hash aggregates
with map-side partial steps; ordered per-key logic goes through
:mod:`cairn.operators.sequence` and :mod:`cairn.operators.concurrency`, which
split long keys by time so that a crawler holding a large share of all hits
does not end up in one task.  "Pick one group" queries keep the choice as a
one-row DataFrame and semi-join it back, so nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import tables
from cairn.functions.dates import iso_weekday
from cairn.functions.formatting import text_bar
from cairn.operators.as_of import with_last_mark
from cairn.operators.concurrency import peak_concurrency
from cairn.operators.distinct import distinct_counts
from cairn.operators.pairs import common_groups
from cairn.operators.quantiles import exact_quantiles
from cairn.operators.rows import merge_one_row
from cairn.operators.sequence import (funnel_depth, pair_count, pattern_match, sequence_count,
                                      sequence_positions, step_number)
from cairn.operators.topk import top_k, top_n_per_key
from cairn.sources.layout import expand_globs, write_sorted_partitioned

FUNNEL_STEPS = ["product", "basket", "checkout", "purchase"]
RETURN_TO_PRODUCT = ["product", "checkout", "purchase"]
RETURN_TO_PRODUCT_PATTERN = [1, 2, 1, 2, 3]
BROWSE_STEPS = ["category", "product"]
PATH_STEPS = ["category", "product", "basket", "purchase"]
PATH_PATTERNS = ["(?1)(?2).*(?3).*(?4)", "(?2)(?2)"]


def url() -> Column:
    return F.concat(F.col("path1"), F.lit("/"), F.col("path2"))


def distinct_count(col, approx: bool = False, rsd: float = 0.005) -> Column:
    """Exact distinct count, or a HyperLogLog++ sketch when ``approx`` is set."""
    return F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)


def _hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.hits(spark, sf_dir)


def _date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def _rows_of_group(hits: DataFrame, chosen: DataFrame, keys: list[str], out: list[Column]) -> DataFrame:
    """All hits of the single group in ``chosen`` (at most one row), in time order."""
    return (hits.join(F.broadcast(chosen.select(*keys)), keys, "left_semi")
            .select(*out).orderBy("timestamp"))


def _first_group(groups: DataFrame) -> DataFrame:
    return top_k(groups.select("userid", "sessionid"), 1, [F.asc("sessionid"), F.asc("userid")])


# --- profiles ---------------------------------------------------------------

def hits_overview(spark: SparkSession, sf_dir: str, approx: bool = False) -> DataFrame:
    hits = _hits(spark, sf_dir)
    base = [F.min("date").alias("min_date"), F.max("date").alias("max_date"),
            F.count(F.lit(1)).alias("hits")]
    if approx:
        return hits.agg(*base, distinct_count("userid", True).alias("users"),
                        distinct_count("sessionid", True).alias("sessions"))
    return distinct_counts(hits, [], {"users": F.col("userid"), "sessions": F.col("sessionid")},
                           hits.agg(*base))


def hits_profile(spark: SparkSession, sf_dir: str, approx: bool = False) -> DataFrame:
    """Row counts and distinct counts; the array distincts run in their own
    branch so exploding products does not multiply the row counts."""
    hits = _hits(spark, sf_dir)
    items = hits.select(F.inline("products"))
    order = ["hits", "users", "min_ts", "max_ts", "sessions", "ips", "user_agents", "external_users",
             "products", "categories"]
    row_cols = {"users": "userid", "sessions": "sessionid", "ips": "ip_hash",
                "user_agents": "useragentid", "external_users": "external_userid"}
    base = hits.agg(F.count(F.lit(1)).alias("hits"), F.min("timestamp").alias("min_ts"),
                    F.max("timestamp").alias("max_ts"))
    if approx:
        rows = hits.agg(*[distinct_count(c, True).alias(n) for n, c in row_cols.items()])
        its = items.agg(distinct_count("id", True).alias("products"),
                        distinct_count("category", True).alias("categories"))
        return merge_one_row(base, rows, its).select(*order)
    rows = distinct_counts(hits, [], {n: F.col(c) for n, c in row_cols.items()}, base)
    its = distinct_counts(items, [], {"products": F.col("id"), "categories": F.col("category")})
    return merge_one_row(rows, its).select(*order)


def hits_by_page_type(spark: SparkSession, sf_dir: str, approx: bool = False) -> DataFrame:
    hits = _hits(spark, sf_dir)
    sample = F.coalesce(F.min(F.when(F.col("path2") != "", F.col("path2"))), F.lit("")).alias("path2_sample")
    if approx:
        return hits.groupBy("path1").agg(
            F.count(F.lit(1)).alias("hits"), distinct_count("path2", True).alias("subpages"),
            sample, distinct_count("userid", True).alias("users"))
    base = hits.groupBy("path1").agg(F.count(F.lit(1)).alias("hits"), sample)
    out = distinct_counts(hits, ["path1"], {"subpages": F.col("path2"), "users": F.col("userid")}, base)
    return out.select("path1", "hits", "subpages", "path2_sample", "users")


def hits_top_referrers(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    counted = _hits(spark, sf_dir).groupBy("ref_domain").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(counted, k, [F.desc("hits"), F.asc("ref_domain")])


def hits_by_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _hits(spark, sf_dir).groupBy("device_type").agg(F.count(F.lit(1)).alias("hits"))


def hits_category_purchases(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    items = _hits(spark, sf_dir).where(F.col("path1") == "purchase").select(F.inline("products"))
    per = items.groupBy("category").agg(F.min("price").alias("min_price"),
                                        F.max("price").alias("max_price"),
                                        F.count(F.lit(1)).alias("n"))
    return top_k(per, k, [F.desc("n"), F.asc("category")])


def hits_category_sales(spark: SparkSession, sf_dir: str, k: int = 20, approx: bool = False) -> DataFrame:
    items = _hits(spark, sf_dir).select("sessionid", "timestamp", "path1", F.inline("products"))
    sale = F.when(F.col("path1") == "purchase", F.struct("sessionid", "timestamp"))
    prices = [F.min("price").alias("min_price"), F.max("price").alias("max_price")]
    if approx:
        per = items.groupBy("category").agg(*prices, distinct_count("id", True).alias("products"),
                                            distinct_count(sale, True).alias("sales"))
    else:
        per = distinct_counts(items, ["category"], {"products": F.col("id"), "sales": sale},
                              items.groupBy("category").agg(*prices))
    per = per.select("category", "min_price", "max_price", "products", "sales")
    return top_k(per, k, [F.desc("sales"), F.asc("category")])


def hits_purchases_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (_hits(spark, sf_dir).where(F.col("path1") == "purchase")
            .groupBy(iso_weekday("date").alias("week_day"))
            .agg(F.count(F.lit(1)).alias("purchases")))


# --- sessions ---------------------------------------------------------------

def hits_session_timeline(spark: SparkSession, sf_dir: str, sessionid: int | None = None) -> DataFrame:
    hits = _hits(spark, sf_dir)
    if sessionid is None:
        sizes = hits.groupBy("sessionid").agg(F.count(F.lit(1)).alias("n"))
        chosen = top_k(sizes, 1, [F.desc("n"), F.asc("sessionid")])
    else:
        chosen = spark.range(1).select(F.lit(sessionid).cast("long").alias("sessionid"))
    return (hits.join(F.broadcast(chosen.select("sessionid")), "sessionid", "left_semi")
            .select(*hits.columns).orderBy("timestamp"))


def hits_session_context(spark: SparkSession, sf_dir: str, day: str = "2025-12-01") -> DataFrame:
    rows = _hits(spark, sf_dir).where(F.col("date") == _date(day)).select(
        "sessionid", "timestamp", "path1", "path2")
    orders = (rows.where(F.col("path1") == "purchase").groupBy("sessionid")
              .agg(F.hex(F.unix_seconds(F.min("timestamp"))).alias("orderid")))
    numbered = sequence_positions(rows, ["sessionid"], "timestamp", ["path1", "path2"])
    return (numbered.join(orders, "sessionid", "left")
            .select("timestamp", "sessionid", "eventnumber",
                    (F.col("events_count") - F.col("eventnumber") + 1).cast("int").alias("reversed_eventnumber"),
                    F.coalesce("orderid", F.lit("")).alias("orderid"),
                    F.col("events_count").cast("long").alias("events_count"),
                    "path1", "path2",
                    (F.unix_seconds("next_ts") - F.unix_seconds("timestamp")).alias("time_on_page")))


def entry_exit(hits: DataFrame) -> DataFrame:
    """First and last url per session; ties in time go to the smallest / largest url."""
    visit = F.struct(F.col("timestamp"), url().alias("url"))
    return hits.groupBy("sessionid").agg(
        F.min(visit).getField("url").alias("first_url"),
        F.max(visit).getField("url").alias("last_url"),
        F.count(F.lit(1)).alias("hits"))


def hits_entry_exit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return entry_exit(_hits(spark, sf_dir))


def hits_top_exit_pages(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    per = entry_exit(_hits(spark, sf_dir)).groupBy("last_url").agg(
        F.count(F.lit(1)).alias("session_count"))
    return top_k(per, k, [F.desc("session_count"), F.asc("last_url")])


def session_spans(hits: DataFrame) -> DataFrame:
    return hits.groupBy("sessionid").agg(F.min("timestamp").alias("start"),
                                         F.max("timestamp").alias("end"))


def hits_peak_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    peak = peak_concurrency(session_spans(_hits(spark, sf_dir)), "start", "end")
    return peak.select(F.coalesce("max_simultaneous", F.lit(0)).cast("long").alias("max_simultaneous"))


def hits_hourly_peak(spark: SparkSession, sf_dir: str, date_from: str = "2025-12-01",
                     date_to: str = "2025-12-03") -> DataFrame:
    rows = _hits(spark, sf_dir).where(F.col("date").between(_date(date_from), _date(date_to)))
    spans = session_spans(rows).withColumn("hour", F.date_trunc("hour", "start"))
    peaks = peak_concurrency(spans, "start", "end", ["hour"])
    hours = spans.select("hour").distinct()
    return (hours.join(peaks, "hour", "left")
            .select("hour", F.coalesce("max_simultaneous", F.lit(0)).cast("long").alias("max_simultaneous"))
            .withColumn("bar", text_bar(F.col("max_simultaneous"), 10, 900, 80)))


def hits_peak_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    spans = session_spans(_hits(spark, sf_dir))
    bounds = spans.agg(F.min("start").alias("min_start"), F.max("end").alias("max_end"))
    peak = peak_concurrency(spans, "start", "end").select("peak_at")
    return merge_one_row(bounds, peak)


def first_times(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Earliest checkout and purchase time per group (NULL when it has none)."""
    return (hits.where(F.col("path1").isin("checkout", "purchase")).groupBy(*keys).agg(
        F.min(F.when(F.col("path1") == "checkout", F.col("timestamp"))).alias("checkout_begin_time"),
        F.min(F.when(F.col("path1") == "purchase", F.col("timestamp"))).alias("purchase_time")))


def hits_checkout_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    return first_times(_hits(spark, sf_dir), ["sessionid"])


def hits_active_users(spark: SparkSession, sf_dir: str, last_date: str = "2026-01-15") -> DataFrame:
    """Each user's latest active day in the month up to ``last_date`` decides all
    three counts, so one exact distinct aggregation replaces three."""
    last = _date(last_date)
    latest = (_hits(spark, sf_dir)
              .where(F.col("date").between(F.date_sub(last, 30), last))
              .groupBy("userid").agg(F.max("date").alias("d")))
    return latest.agg(F.count_if(F.col("d") == last).alias("users_today"),
                      F.count_if(F.col("d") >= F.date_sub(last, 7)).alias("users_last_week"),
                      F.count(F.lit(1)).alias("users_last_month"))


def hits_checkout_quantiles(spark: SparkSession, sf_dir: str,
                            levels: tuple[float, ...] = (0.05, 0.2, 0.5, 0.95)) -> DataFrame:
    times = first_times(_hits(spark, sf_dir), ["sessionid"]).where(
        F.col("checkout_begin_time").isNotNull() & F.col("purchase_time").isNotNull())
    durations = times.select(
        (F.unix_seconds("purchase_time") - F.unix_seconds("checkout_begin_time")).alias("d"))
    return exact_quantiles(durations, [], "d", list(levels), "seconds").drop("n")


def purchase_before_checkout(hits: DataFrame) -> DataFrame:
    t = first_times(hits, ["userid", "sessionid"])
    return t.where(F.col("purchase_time") < F.col("checkout_begin_time")).select("userid", "sessionid")


def hits_purchase_before_checkout(spark: SparkSession, sf_dir: str) -> DataFrame:
    return purchase_before_checkout(_hits(spark, sf_dir))


def hits_anomaly_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    hits = _hits(spark, sf_dir)
    chosen = _first_group(purchase_before_checkout(hits))
    return _rows_of_group(hits, chosen, ["userid", "sessionid"],
                          ["sessionid", "timestamp", url().alias("url")])


# --- sequences and funnels ----------------------------------------------------

def return_to_product(hits: DataFrame) -> DataFrame:
    cond = hits.withColumn("_cond", step_number("path1", RETURN_TO_PRODUCT))
    return pattern_match(cond, ["userid", "sessionid"], "timestamp", "_cond", RETURN_TO_PRODUCT_PATTERN)


def hits_return_to_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return return_to_product(_hits(spark, sf_dir))


def hits_pattern_timeline(spark: SparkSession, sf_dir: str, max_hits: int = 20) -> DataFrame:
    hits = _hits(spark, sf_dir)
    keys = ["userid", "sessionid"]
    sizes = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < max_hits)
    chosen = _first_group(return_to_product(hits).join(sizes, keys))
    return _rows_of_group(hits, chosen, keys, ["sessionid", "timestamp", url().alias("url")])


def hits_sequence_count(spark: SparkSession, sf_dir: str, steps: list[str] | None = None,
                        patterns: list[str] | None = None) -> DataFrame:
    """How often each user's pages follow each pattern; repeated hits count."""
    cond = _hits(spark, sf_dir).select("userid", "timestamp",
                                       step_number("path1", steps or PATH_STEPS).alias("_cond"))
    return sequence_count(cond, ["userid"], "timestamp", "_cond", patterns or PATH_PATTERNS)


def hits_browse_depth(spark: SparkSession, sf_dir: str,
                      levels: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    hits = _hits(spark, sf_dir)
    users = hits.groupBy("userid").agg(F.max(F.col("path1") == "purchase").alias("buyer"))
    cond = hits.withColumn("_cond", step_number("path1", BROWSE_STEPS))
    pairs = pair_count(cond, ["userid"], "timestamp", "_cond", 1, 2)
    per_user = users.join(pairs, "userid", "left").select(
        "buyer", F.coalesce("pairs", F.lit(0)).alias("cat2prod"))
    return exact_quantiles(per_user, ["buyer"], "cat2prod", list(levels), "value").drop("n")


def funnel(hits: DataFrame, keys: list[str], window_seconds: int) -> DataFrame:
    steps = hits.withColumn("_step", step_number("path1", FUNNEL_STEPS))
    return funnel_depth(steps, keys, "timestamp", "_step", len(FUNNEL_STEPS), window_seconds)


def hits_funnel(spark: SparkSession, sf_dir: str, window_seconds: int = 300) -> DataFrame:
    hits = _hits(spark, sf_dir)
    depth = funnel(hits, ["userid"], window_seconds)
    everyone = hits.select("userid", F.lit(0).alias("depth"))
    per_user = everyone.unionByName(depth).groupBy("userid").agg(F.max("depth").alias("d"))
    d = F.col("d")
    return per_user.agg(
        F.count(F.lit(1)).alias("users_overall"),
        F.count_if(d >= 0).alias("users_at_step0"),
        F.count_if(d >= 1).alias("users_at_step1"),
        F.count_if(d >= 2).alias("users_at_step2"),
        F.count_if(d >= 3).alias("users_at_step3"),
        F.count_if(d == 4).alias("users_at_step4"))


def hits_fast_clickers(spark: SparkSession, sf_dir: str, window_seconds: int = 10) -> DataFrame:
    hits = _hits(spark, sf_dir)
    keys = ["userid", "sessionid"]
    complete = funnel(hits, keys, window_seconds).where(F.col("depth") == len(FUNNEL_STEPS))
    chosen = _first_group(complete)
    return _rows_of_group(hits, chosen, keys, ["userid", "sessionid", "timestamp", url().alias("url")])


# --- retention --------------------------------------------------------------

def retention_flags(hits: DataFrame, start: str, days: int, cohort_only: bool = True,
                    reach_days: int | None = None) -> DataFrame:
    """Per user: ``ret`` = [returned on day k] for k < days, each flag ANDed with day 0.

    Users appear when active on any day of ``[start, start + reach_days]``
    (``days - 1`` by default); with ``cohort_only`` only users active on ``start``.
    """
    first = _date(start)
    last_day = days - 1 if reach_days is None else max(reach_days, days - 1)
    scoped = hits.where(F.col("date").between(first, F.date_add(first, last_day)))
    on_day = [F.max((F.col("date") == F.date_add(first, k)).cast("int")).alias(f"_d{k}")
              for k in range(days)]
    per_user = scoped.groupBy("userid").agg(*on_day)
    flags = [F.col("_d0")] + [F.col("_d0") * F.col(f"_d{k}") for k in range(1, days)]
    out = per_user.select("userid", F.array(*flags).alias("ret"))
    if cohort_only:
        out = out.where(F.col("ret")[0] == 1)
    return out


def hits_user_retention(spark: SparkSession, sf_dir: str, start: str = "2025-12-01", days: int = 4,
                        cohort_only: bool = True) -> DataFrame:
    return retention_flags(_hits(spark, sf_dir), start, days, cohort_only,
                           None if cohort_only else 10)


def hits_retention_curve(spark: SparkSession, sf_dir: str, start: str = "2025-12-01",
                         days: int = 8) -> DataFrame:
    flags = retention_flags(_hits(spark, sf_dir), start, days, cohort_only=True)
    totals = flags.agg(*[F.coalesce(F.sum(F.col("ret")[k]), F.lit(0)).cast("long").alias(f"u{k}")
                         for k in range(days)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("day_offset"), F.col(f"u{k}").alias("users")) for k in range(days)])))


# --- loading and sampling -------------------------------------------------------

def conform_hits(df: DataFrame) -> DataFrame:
    """Cast a hits DataFrame to the table's types and column order."""
    schema = tables.HITS.schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_hits(spark: SparkSession, source: str | list[str], dest: str) -> DataFrame:
    """Load hits Parquet copies (path patterns allowed) into a table partitioned by
    month of ``date`` and ordered by (counterid, userid, sessionid, timestamp)
    inside each partition; returns the table as read back."""
    paths = expand_globs(source)
    df = conform_hits(spark.read.parquet(*paths))  # with the files' own types
    write_sorted_partitioned(df.withColumn("month", F.date_format("date", "yyyyMM").cast("int")),
                             dest, ["month"], list(tables.HITS.sort_by))
    back = spark.read.parquet(dest).drop("month")
    return back.select(*[f.name for f in tables.HITS.schema.fields])


def hits_load(spark: SparkSession, sf_dir: str, dest: str | None = None) -> DataFrame:
    from cairn.session import work_dir
    return load_hits(spark, f"{sf_dir.rstrip('/')}/hits*.parquet", dest or work_dir(spark, "hits"))


def sample_users(hits: DataFrame, n: int = 10, k: int = 1, key: str = "userid") -> DataFrame:
    """Keep whole users: a user is kept when a fixed hash of its id falls in k of n slots."""
    return hits.where(F.pmod(F.xxhash64(F.col(key)), F.lit(n)) < k)


def hits_sample_users(spark: SparkSession, sf_dir: str, n: int = 10, k: int = 1) -> DataFrame:
    return sample_users(_hits(spark, sf_dir), n, k)


# --- sales ----------------------------------------------------------------------

def hits_bought_together(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """For every product, the ``n`` others that most of its buyers also bought."""
    sales = _hits(spark, sf_dir).where("path1 = 'purchase'")
    bought = sales.select("userid", F.explode("products.id").alias("product")).dropna().distinct()
    pairs = common_groups(bought, "userid", "product")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product"), F.col("b").alias("other_product")),
        F.struct(F.col("b").alias("product"), F.col("a").alias("other_product")))).alias("p"),
        F.col("groups").alias("buyers")).select("p.*", "buyers")
    return top_n_per_key(both, n, ["product"], [F.desc("buyers"), F.asc("other_product")], position="position").select(
        "product", "other_product", "position", "buyers")


def hits_campaign_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases, revenue in cents and buyers per campaign: that of the buyer's last visit through one."""
    hits = _hits(spark, sf_dir)
    # Copies can only be told by all columns, so only rows that count are compared.
    source, medium = (F.lower(F.trim(F.coalesce(c, F.lit("")))) for c in ("utm_source", "utm_medium"))
    touches = hits.where(source != "").select(
        "userid", "timestamp", F.struct(source.alias("utm_source"), medium.alias("utm_medium")).alias("campaign"))
    revenue = F.aggregate(F.coalesce("products", F.array().cast(hits.schema["products"].dataType)),
                          F.lit(0).cast("long"),
                          lambda total, p: total + F.coalesce(p["price"] * p["quantity"], F.lit(0)))
    purchases = hits.where("path1 = 'purchase'").distinct().select("userid", "timestamp", revenue.alias("revenue"))
    credited = with_last_mark(purchases, touches, "userid", "timestamp", "campaign")
    return credited.groupBy(F.coalesce("campaign.utm_source", F.lit("")).alias("utm_source"),
                            F.coalesce("campaign.utm_medium", F.lit("")).alias("utm_medium")).agg(
        F.count("*").alias("purchases"), F.sum("revenue").alias("revenue"), F.count_distinct("userid").alias("buyers"))
