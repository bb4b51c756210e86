"""Reference SQL for the clickstream queries that plain SQL can state.

Written for DuckDB over the hits table registered as a view.  Tests compare
each with the DataFrame query of the same name.  Funnels, sequence patterns
and concurrency have no SQL here; tests check them against brute force.
"""

HITS_SQL = {
    "hits_overview": """
        SELECT min(date) AS min_date, max(date) AS max_date, count(*) AS hits,
               count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions FROM hits""",
    "hits_profile": """
        SELECT * FROM
          (SELECT count(*) AS hits, count(DISTINCT userid) AS users, min(timestamp) AS min_ts,
                  max(timestamp) AS max_ts, count(DISTINCT sessionid) AS sessions,
                  count(DISTINCT ip_hash) AS ips, count(DISTINCT useragentid) AS user_agents,
                  count(DISTINCT external_userid) AS external_users FROM hits) a,
          (SELECT count(DISTINCT p.id) AS products, count(DISTINCT p.category) AS categories
           FROM (SELECT unnest(products) AS p FROM hits) x) b""",
    "hits_by_page_type": """
        SELECT path1, count(*) AS hits, count(DISTINCT path2) AS subpages,
               coalesce(min(path2) FILTER (WHERE path2 <> ''), '') AS path2_sample,
               count(DISTINCT userid) AS users FROM hits GROUP BY path1""",
    "hits_top_referrers": """
        SELECT ref_domain, count(*) AS hits FROM hits GROUP BY 1 ORDER BY hits DESC, ref_domain LIMIT 30""",
    "hits_by_device": "SELECT device_type, count(*) AS hits FROM hits GROUP BY 1",
    "hits_category_purchases": """
        SELECT p.category AS category, min(p.price) AS min_price, max(p.price) AS max_price, count(*) AS n
        FROM (SELECT unnest(products) AS p FROM hits WHERE path1 = 'purchase') x
        GROUP BY 1 ORDER BY n DESC, category LIMIT 20""",
    "hits_category_sales": """
        SELECT p.category AS category, min(p.price) AS min_price, max(p.price) AS max_price,
               count(DISTINCT p.id) AS products,
               count(DISTINCT CASE WHEN path1 = 'purchase' THEN (sessionid, timestamp) END) AS sales
        FROM (SELECT sessionid, timestamp, path1, unnest(products) AS p FROM hits) x
        GROUP BY 1 ORDER BY sales DESC, category LIMIT 20""",
    "hits_purchases_by_weekday": """
        SELECT CAST(isodow(date) AS INT) AS week_day, count(*) AS purchases FROM hits
        WHERE path1 = 'purchase' GROUP BY 1""",
    "hits_entry_exit": """
        SELECT sessionid, min((timestamp, path1 || '/' || path2))[2] AS first_url,
               max((timestamp, path1 || '/' || path2))[2] AS last_url, count(*) AS hits
        FROM hits GROUP BY sessionid""",
    "hits_top_exit_pages": """
        SELECT last_url, count(*) AS session_count FROM (
          SELECT sessionid, max((timestamp, path1 || '/' || path2))[2] AS last_url FROM hits GROUP BY 1) s
        GROUP BY 1 ORDER BY session_count DESC, last_url LIMIT 10""",
    "hits_checkout_times": """
        SELECT sessionid, min(timestamp) FILTER (WHERE path1 = 'checkout') AS checkout_begin_time,
               min(timestamp) FILTER (WHERE path1 = 'purchase') AS purchase_time
        FROM hits WHERE path1 IN ('checkout', 'purchase') GROUP BY sessionid""",
    "hits_active_users": """
        SELECT count(DISTINCT userid) FILTER (WHERE date = DATE '2026-01-15') AS users_today,
               count(DISTINCT userid) FILTER (WHERE date >= DATE '2026-01-08') AS users_last_week,
               count(DISTINCT userid) AS users_last_month
        FROM hits WHERE date BETWEEN DATE '2025-12-16' AND DATE '2026-01-15'""",
    "hits_checkout_quantiles": """
        WITH d AS (
          SELECT epoch(min(timestamp) FILTER (WHERE path1 = 'purchase'))
                 - epoch(min(timestamp) FILTER (WHERE path1 = 'checkout')) AS s
          FROM hits GROUP BY sessionid
          HAVING count(*) FILTER (WHERE path1 = 'purchase') > 0
             AND count(*) FILTER (WHERE path1 = 'checkout') > 0)
        SELECT CAST(unnest([0.05, 0.2, 0.5, 0.95]) AS DOUBLE) AS level,
               CAST(unnest(q) AS DOUBLE) AS seconds
        FROM (SELECT quantile_cont(s, [0.05, 0.2, 0.5, 0.95]) AS q FROM d) t""",
    "hits_purchase_before_checkout": """
        SELECT userid, sessionid FROM hits GROUP BY 1, 2
        HAVING min(timestamp) FILTER (WHERE path1 = 'purchase')
             < min(timestamp) FILTER (WHERE path1 = 'checkout')""",
    "hits_user_retention": """
        SELECT userid, [a, a * b, a * c, a * d] AS ret FROM (
          SELECT userid, max(CASE WHEN date = DATE '2025-12-01' THEN 1 ELSE 0 END) AS a,
                 max(CASE WHEN date = DATE '2025-12-02' THEN 1 ELSE 0 END) AS b,
                 max(CASE WHEN date = DATE '2025-12-03' THEN 1 ELSE 0 END) AS c,
                 max(CASE WHEN date = DATE '2025-12-04' THEN 1 ELSE 0 END) AS d
          FROM hits WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-04' GROUP BY userid) t
        WHERE a = 1""",
    "hits_retention_curve": """
        WITH u AS (
          SELECT userid, max(CASE WHEN date = DATE '2025-12-01' THEN 1 ELSE 0 END) AS d0,
                 list(DISTINCT CAST(date - DATE '2025-12-01' AS INT)) AS offs
          FROM hits WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-08' GROUP BY userid)
        SELECT CAST(o AS INT) AS day_offset,
               CAST(count(*) FILTER (WHERE d0 = 1 AND list_contains(offs, o)) AS BIGINT) AS users
        FROM u, range(0, 8) r(o) GROUP BY o""",
    "hits_session_context": """
        WITH r AS (SELECT sessionid, timestamp, path1, path2 FROM hits WHERE date = DATE '2025-12-01'),
        o AS (SELECT sessionid, upper(hex(CAST(epoch(min(timestamp)) AS BIGINT))) AS orderid
              FROM r WHERE path1 = 'purchase' GROUP BY 1)
        SELECT timestamp, r.sessionid,
               CAST(row_number() OVER w AS INT) AS eventnumber,
               CAST(count(*) OVER (PARTITION BY r.sessionid) - row_number() OVER w + 1 AS INT) AS reversed_eventnumber,
               coalesce(orderid, '') AS orderid,
               count(*) OVER (PARTITION BY r.sessionid) AS events_count, path1, path2,
               CAST(epoch(lead(timestamp) OVER w) - epoch(timestamp) AS BIGINT) AS time_on_page
        FROM r LEFT JOIN o USING (sessionid)
        WINDOW w AS (PARTITION BY r.sessionid ORDER BY timestamp, path1, path2)""",
    "hits_session_timeline": """
        WITH pick AS (SELECT sessionid FROM hits GROUP BY sessionid ORDER BY count(*) DESC, sessionid LIMIT 1)
        SELECT * FROM hits WHERE sessionid IN (SELECT sessionid FROM pick)""",
    "hits_anomaly_timeline": """
        WITH g AS (
          SELECT userid, sessionid FROM hits GROUP BY 1, 2
          HAVING min(timestamp) FILTER (WHERE path1 = 'purchase')
               < min(timestamp) FILTER (WHERE path1 = 'checkout')
          ORDER BY sessionid, userid LIMIT 1)
        SELECT sessionid, timestamp, path1 || '/' || path2 AS url FROM hits
        WHERE (userid, sessionid) IN (SELECT (userid, sessionid) FROM g)""",
    "hits_peak_sessions": """
        WITH s AS (SELECT sessionid, epoch(min(timestamp)) AS a, epoch(max(timestamp)) AS b
                   FROM hits GROUP BY 1 HAVING max(timestamp) > min(timestamp)),
        p AS (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s),
        i AS (SELECT t, sum(d) AS d FROM p GROUP BY t),
        r AS (SELECT t, sum(d) OVER (ORDER BY t) AS open FROM i)
        SELECT CAST(coalesce(max(open), 0) AS BIGINT) AS max_simultaneous FROM r""",
    "hits_peak_time": """
        WITH all_s AS (SELECT sessionid, min(timestamp) AS a, max(timestamp) AS b FROM hits GROUP BY 1),
        s AS (SELECT epoch(a) AS a, epoch(b) AS b FROM all_s WHERE b > a),
        p AS (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s),
        i AS (SELECT t, sum(d) AS d FROM p GROUP BY t),
        r AS (SELECT t, sum(d) OVER (ORDER BY t) AS open FROM i)
        SELECT (SELECT min(a) FROM all_s) AS min_start, (SELECT max(b) FROM all_s) AS max_end,
               (SELECT make_timestamp(CAST(min(t) * 1000000 AS BIGINT)) FROM r
                WHERE open = (SELECT max(open) FROM r)) AS peak_at""",
    "hits_hourly_peak": """
        WITH s AS (SELECT sessionid, min(timestamp) AS a, max(timestamp) AS b FROM hits
                   WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-03' GROUP BY 1),
        h AS (SELECT date_trunc('hour', a) AS hour, epoch(a) AS a, epoch(b) AS b FROM s),
        p AS (SELECT hour, a AS t, 1 AS d FROM h WHERE b > a
              UNION ALL SELECT hour, b, -1 FROM h WHERE b > a),
        i AS (SELECT hour, t, sum(d) AS d FROM p GROUP BY 1, 2),
        r AS (SELECT hour, sum(d) OVER (PARTITION BY hour ORDER BY t) AS open FROM i),
        m AS (SELECT hour, max(open) AS peak FROM r GROUP BY 1),
        x AS (SELECT DISTINCT h.hour, CAST(coalesce(m.peak, 0) AS BIGINT) AS max_simultaneous
              FROM h LEFT JOIN m USING (hour))
        SELECT hour, max_simultaneous,
               repeat('█', CAST(round(80 * least(1, greatest(0, (max_simultaneous - 10) / 890.0))) AS INT)) AS bar
        FROM x""",
    "hits_load": "SELECT * FROM hits",
    "hits_bought_together": """
        WITH s AS (SELECT userid, unnest(products).id AS product FROM hits WHERE path1 = 'purchase'),
        b AS (SELECT DISTINCT * FROM s WHERE product IS NOT NULL),
        p AS (SELECT x.product, y.product AS other_product, count(*) AS buyers
              FROM b x JOIN b y ON x.userid = y.userid AND x.product <> y.product GROUP BY 1, 2)
        SELECT product, other_product,
               CAST(row_number() OVER (PARTITION BY product ORDER BY buyers DESC, other_product) AS INT) AS position,
               buyers
        FROM p QUALIFY position <= 5""",
    "hits_campaign_attribution": """
        WITH h AS (SELECT DISTINCT * FROM hits),
        t AS (SELECT userid, timestamp, lower(trim(utm_source)) AS s, lower(trim(coalesce(utm_medium, ''))) AS m
              FROM h WHERE trim(coalesce(utm_source, '')) <> ''),
        first_t AS (SELECT userid, timestamp, min({'s': s, 'm': m}) AS c FROM t GROUP BY 1, 2),
        p AS (SELECT userid, timestamp, coalesce(list_sum(list_transform(products,
                     lambda x: coalesce(x.price * x.quantity, 0))), 0) AS revenue
              FROM h WHERE path1 = 'purchase')
        SELECT coalesce(c.s, '') AS utm_source, coalesce(c.m, '') AS utm_medium, count(*) AS purchases,
               CAST(sum(revenue) AS BIGINT) AS revenue, count(DISTINCT p.userid) AS buyers
        FROM p ASOF LEFT JOIN first_t ON p.userid = first_t.userid AND p.timestamp >= first_t.timestamp
        GROUP BY 1, 2""",
}
