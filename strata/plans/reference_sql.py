"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a complete query over the landing tables registered as
views under their own names. The test suite runs them in DuckDB and
compares the rows with the Spark jobs. Percentages use exact integer
arithmetic, rounding half away from zero, as the jobs do.
"""

from __future__ import annotations


def pct(num: str, den: str) -> str:
    """SQL for 100 * num / den, half away from zero to 2 places, exactly."""
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END)")


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


VALID_ORDERS = """
valid_orders AS (
  SELECT * FROM order_feed
  WHERE order_id IS NOT NULL AND order_id <> ''
    AND customer_id IS NOT NULL AND customer_id <> ''
    AND order_date IS NOT NULL
    AND quantity > 0 AND price >= 0 AND NOT isnan(price)
    AND order_date <= DATE '2025-01-01')"""

SILVER_ORDERS_BASE = VALID_ORDERS + """,
silver_orders_base AS (
  SELECT order_id, order_date, customer_id, lower(trim(status, ' ')) AS status, quantity, price,
         product_sku, notes, channel, source_file, ingested_at, line_no,
         CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS DOUBLE) AS line_total
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY ingested_at, source_file, line_no) AS rn
        FROM valid_orders)
  WHERE rn = 1),
completed AS (
  SELECT *, strftime(order_date, '%Y-%m') AS month FROM silver_orders_base
  WHERE status = 'complete')"""

SILVER_CUSTOMERS = """
silver_customers AS (
  SELECT customer_id, name, email, phone, signup_date, city, state, extra_info,
         source_file, ingested_at, line_no,
         (email IS NOT NULL AND email <> '') AS has_email,
         (phone IS NOT NULL AND phone <> '') AS has_phone
  FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email),
               row_number() OVER (PARTITION BY customer_id
                                  ORDER BY ingested_at, source_file, line_no) AS rn
        FROM customer_feed
        WHERE customer_id IS NOT NULL AND customer_id <> '' AND name IS NOT NULL AND name <> '')
  WHERE rn = 1)"""

SILVER_ORDERS = SILVER_ORDERS_BASE + "," + SILVER_CUSTOMERS + """,
silver_orders AS (
  SELECT o.*, c.name, c.email, c.city, c.state, (c.customer_id IS NOT NULL) AS has_customer_data
  FROM silver_orders_base o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id)"""

CUSTOMER_METRICS = """,
customer_metrics AS (
  SELECT t.customer_id, c.name, c.email, t.total_spent, t.order_count,
         t.total_spent / t.order_count AS avg_order_value,
         t.first_order_date, t.last_order_date,
         CASE WHEN t.order_count >= 5 THEN 'VIP' WHEN t.order_count >= 3 THEN 'Regular'
              WHEN t.order_count = 2 THEN 'Repeat' ELSE 'One-time' END AS customer_segment
  FROM (SELECT customer_id, CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
               CAST(count(*) AS BIGINT) AS order_count,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM completed GROUP BY customer_id) t
  LEFT JOIN silver_customers c ON t.customer_id = c.customer_id)"""

MONTHLY_REVENUE = """,
monthly_revenue AS (
  SELECT month, CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM completed GROUP BY month)"""

REPEAT_RATE = """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS order_number
  FROM completed),
repeat_rate AS (
  SELECT month, CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
         CAST(count(*) FILTER (WHERE order_number > 1) AS BIGINT) AS repeat_customer_orders,
         CAST(count(DISTINCT customer_id) FILTER (WHERE order_number > 1) AS BIGINT) AS repeat_customers
  FROM numbered GROUP BY month)"""

GOLD_MONTHLY_REVENUE_SQL = "WITH" + SILVER_ORDERS_BASE + MONTHLY_REVENUE + """
SELECT * FROM monthly_revenue"""

SILVER_CUSTOMERS_SQL = "WITH" + SILVER_CUSTOMERS + " SELECT * FROM silver_customers"

SILVER_ORDERS_SQL = "WITH" + SILVER_ORDERS + " SELECT * FROM silver_orders"

GOLD_CUSTOMER_METRICS_SQL = "WITH" + SILVER_ORDERS_BASE + "," + SILVER_CUSTOMERS + CUSTOMER_METRICS + """
SELECT * FROM customer_metrics"""

GOLD_SEGMENT_DISTRIBUTION_SQL = "WITH" + SILVER_ORDERS_BASE + "," + SILVER_CUSTOMERS + CUSTOMER_METRICS + """
SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) AS segment_revenue
FROM customer_metrics GROUP BY customer_segment"""

GOLD_REPEAT_CUSTOMER_RATE_SQL = "WITH" + SILVER_ORDERS_BASE + REPEAT_RATE + f"""
SELECT month, total_customers, repeat_customer_orders, repeat_customers,
       {pct('repeat_customers', 'total_customers')} AS repeat_customer_rate
FROM repeat_rate"""

GOLD_KPI_SUMMARY_SQL = ("WITH" + SILVER_ORDERS_BASE + "," + SILVER_CUSTOMERS + CUSTOMER_METRICS
                        + MONTHLY_REVENUE + REPEAT_RATE + f""",
rates AS (SELECT {pct('repeat_customers', 'total_customers')} AS r FROM repeat_rate)
SELECT (SELECT CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) FROM monthly_revenue) AS total_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM customer_metrics) AS total_customers,
       (SELECT avg(avg_order_value) FROM customer_metrics) AS avg_order_value,
       (SELECT CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) / sum(order_count)
          FROM monthly_revenue) AS revenue_per_order,
       (SELECT CAST(count(*) FILTER (WHERE customer_segment = 'VIP') AS BIGINT)
          FROM customer_metrics) AS vip_customers,
       (SELECT avg(r) FROM rates) AS avg_repeat_rate""")

_BASE = "WITH" + SILVER_ORDERS_BASE
_WITH_CUSTOMERS = "WITH" + SILVER_ORDERS_BASE + "," + SILVER_CUSTOMERS

COHORT_RETENTION_SQL = _BASE + f""",
cm AS (SELECT DISTINCT customer_id, month FROM completed),
firsts AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY customer_id),
act AS (
  SELECT f.cohort,
         CAST((CAST(substr(cm.month, 1, 4) AS INT) * 12 + CAST(substr(cm.month, 6, 2) AS INT))
            - (CAST(substr(f.cohort, 1, 4) AS INT) * 12 + CAST(substr(f.cohort, 6, 2) AS INT)) AS INT)
           AS months_since,
         CAST(count(*) AS BIGINT) AS active_customers
  FROM cm JOIN firsts f USING (customer_id) GROUP BY 1, 2),
sizes AS (SELECT cohort, CAST(count(*) AS BIGINT) AS cohort_size FROM firsts GROUP BY cohort)
SELECT a.cohort, a.months_since, a.active_customers, s.cohort_size,
       {pct('a.active_customers', 's.cohort_size')} AS retention_pct
FROM act a JOIN sizes s USING (cohort)"""

RFM_SCORES_SQL = _BASE + """,
t AS (SELECT customer_id, CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INT) AS recency_days,
             CAST(count(*) AS BIGINT) AS frequency,
             CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS monetary
      FROM completed GROUP BY customer_id),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY frequency) - 1 AS f_below,
             rank() OVER (ORDER BY monetary) - 1 AS m_below,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS r_above FROM t)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * r_above) // n AS INT) AS r_score,
       CAST(1 + (5 * f_below) // n AS INT) AS f_score,
       CAST(1 + (5 * m_below) // n AS INT) AS m_score,
       CAST(1 + (5 * r_above) // n AS VARCHAR) || CAST(1 + (5 * f_below) // n AS VARCHAR)
         || CAST(1 + (5 * m_below) // n AS VARCHAR) AS rfm_code
FROM r"""

MONTHLY_REVENUE_BY_STATE_SQL = _WITH_CUSTOMERS + """
SELECT o.month, c.state, CAST(sum(CAST(o.line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS order_count, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customer_count
FROM completed o LEFT JOIN silver_customers c USING (customer_id)
GROUP BY o.month, c.state"""

CATEGORY_MONTHLY_REVENUE_SQL = _BASE + f""",
g AS (SELECT o.month, p.category, sum(CAST(o.line_total AS DECIMAL(18,2))) AS rev,
             CAST(sum(o.quantity) AS BIGINT) AS quantity
      FROM completed o LEFT JOIN products p ON o.product_sku = p.product_sku
      GROUP BY o.month, p.category),
s AS (SELECT *, sum(rev) OVER (PARTITION BY month) AS tot FROM g)
SELECT month, category, CAST(rev AS DOUBLE) AS revenue, quantity, {pct('rev', 'tot')} AS share_pct FROM s"""

MONTH_OVER_MONTH_GROWTH_SQL = _BASE + f""",
m AS (SELECT month, sum(CAST(line_total AS DECIMAL(18,2))) AS rev FROM completed GROUP BY month),
j AS (SELECT a.month, a.rev, b.rev AS prev FROM m a LEFT JOIN m b
        ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT month, CAST(rev AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       {pct('rev - prev', 'prev')} AS growth_pct FROM j"""

ROLLING_7DAY_REVENUE_SQL = _BASE + """,
d AS (SELECT order_date, sum(CAST(line_total AS DECIMAL(18,2))) AS rev FROM completed GROUP BY order_date)
SELECT a.order_date, CAST(a.rev AS DOUBLE) AS daily_revenue,
       CAST((SELECT sum(b.rev) FROM d b WHERE b.order_date BETWEEN a.order_date - 6 AND a.order_date)
            AS DOUBLE) AS rolling_7d_revenue
FROM d a"""

FIRST_ORDER_LATENCY_SQL = _WITH_CUSTOMERS + """,
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM completed GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, f.first_order_date,
       CAST(date_diff('day', c.signup_date, f.first_order_date) AS INT) AS days_to_first_order
FROM silver_customers c JOIN f USING (customer_id) WHERE c.signup_date IS NOT NULL"""

ORDER_CURRENT_STATE = VALID_ORDERS + """,
order_current_state AS (
  SELECT order_id, order_date, customer_id, lower(trim(status, ' ')) AS status, quantity, price,
         product_sku, notes, channel, source_file, ingested_at, line_no,
         CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS DOUBLE) AS line_total,
         version_count
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn,
               CAST(count(DISTINCT (source_file, line_no)) OVER (PARTITION BY order_id) AS BIGINT)
                 AS version_count
        FROM valid_orders)
  WHERE rn = 1)"""

ORDER_CURRENT_STATE_SQL = "WITH" + ORDER_CURRENT_STATE + " SELECT * FROM order_current_state"

PRODUCT_RETURN_RATE_SQL = "WITH" + ORDER_CURRENT_STATE + f""",
g AS (SELECT product_sku, CAST(count(*) AS BIGINT) AS orders,
             CAST(count(*) FILTER (WHERE status = 'returned') AS BIGINT) AS returned,
             CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled
      FROM order_current_state WHERE product_sku IS NOT NULL GROUP BY product_sku)
SELECT *, {pct('returned + cancelled', 'orders')} AS return_rate_pct FROM g"""

CHANNEL_MIX_SQL = _BASE + f""",
g AS (SELECT month, channel, CAST(count(*) AS BIGINT) AS order_count,
             CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM completed WHERE channel IS NOT NULL GROUP BY month, channel),
s AS (SELECT *, sum(order_count) OVER (PARTITION BY month) AS tot FROM g)
SELECT month, channel, order_count, revenue, {pct('order_count', 'tot')} AS share_pct FROM s"""

SIGNUP_CONVERSION_SQL = _WITH_CUSTOMERS + f""",
c AS (SELECT customer_id, signup_date FROM silver_customers
      WHERE signup_date IS NOT NULL AND signup_date <= DATE '2025-01-01'),
f AS (SELECT c.customer_id, c.signup_date,
             EXISTS (SELECT 1 FROM completed o WHERE o.customer_id = c.customer_id
                     AND o.order_date BETWEEN c.signup_date AND c.signup_date + 30) AS hit
      FROM c),
g AS (SELECT strftime(signup_date, '%Y-%m') AS signup_month, CAST(count(*) AS BIGINT) AS signups,
             CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS converted FROM f GROUP BY 1)
SELECT *, {pct('converted', 'signups')} AS conversion_pct FROM g"""

RAW_MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(coalesce(sum(CASE WHEN NOT isnan(price)
                              THEN CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) END), 0)
            AS DOUBLE) AS revenue
FROM order_feed WHERE lower(trim(status, ' ')) = 'complete' GROUP BY 1"""

ORPHAN_RATE_SQL = "WITH" + SILVER_ORDERS + f""",
g AS (SELECT CAST(count(*) AS BIGINT) AS total_orders,
             CAST(count(*) FILTER (WHERE NOT has_customer_data) AS BIGINT) AS orphan_orders FROM silver_orders)
SELECT *, {pct('orphan_orders', 'total_orders')} AS orphan_pct FROM g"""

REFERENTIAL_INTEGRITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
              (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)) AS BIGINT) AS orphan_orders
FROM order_feed"""

CUSTOMER_CHURN_SQL = _BASE + """
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INT) AS days_since_last_order,
       date_diff('day', max(order_date), DATE '2025-01-01') >= 90 AS is_churned
FROM completed GROUP BY customer_id"""

ORDER_SEQUENCE_SQL = _BASE + """
SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS INT) AS order_number,
       CAST(CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) > 1
                 THEN 1 ELSE 0 END AS INT) AS is_repeat_customer
FROM completed"""

REPEAT_RATE_MULTI_MONTH_SQL = _BASE + f""",
cm AS (SELECT DISTINCT customer_id, month FROM completed),
r AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY month) AS k FROM cm),
g AS (SELECT month, CAST(count(*) AS BIGINT) AS total_customers,
             CAST(count(*) FILTER (WHERE k >= 2) AS BIGINT) AS repeat_customers FROM r GROUP BY month)
SELECT *, {pct('repeat_customers', 'total_customers')} AS repeat_customer_rate FROM g"""

RANK_IN_SEGMENT_SQL = _WITH_CUSTOMERS + CUSTOMER_METRICS + """
SELECT customer_id, customer_segment, total_spent,
       CAST(row_number() OVER (PARTITION BY customer_segment ORDER BY total_spent DESC, customer_id) AS INT)
         AS segment_rank
FROM customer_metrics"""

RUNNING_TOTAL_SQL = _BASE + """
SELECT order_id, customer_id, order_date, line_total,
       CAST(sum(CAST(line_total AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_spent
FROM completed"""

TOP_CUSTOMERS_SQL = _WITH_CUSTOMERS + CUSTOMER_METRICS + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INT) AS rank,
       customer_id, name, total_spent, order_count
FROM customer_metrics ORDER BY total_spent DESC, customer_id LIMIT 20"""

TOP_PRODUCTS_SQL = _BASE + """,
g AS (SELECT o.product_sku, p.product_name,
             CAST(sum(CAST(o.line_total AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
             CAST(sum(o.quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS order_count
      FROM completed o JOIN products p ON o.product_sku = p.product_sku
      GROUP BY o.product_sku, p.product_name)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_sku) AS INT) AS rank, *
FROM g ORDER BY total_revenue DESC, product_sku LIMIT 10"""

TABLE_PREVIEW_SQL = _BASE + """
SELECT order_id, order_date, customer_id, status, line_total
FROM silver_orders_base ORDER BY order_id LIMIT 20"""

_ORDER_COLS = ["order_id", "order_date", "customer_id", "status", "quantity", "price", "product_sku",
               "notes", "channel", "source_file", "ingested_at", "line_no"]

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"{pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct FROM order_feed"
    for c in _ORDER_COLS) + ")"


def _missing(c: str, kind: str) -> str:
    if kind == "string":
        return f"({c} IS NULL OR {c} = '')"
    if kind == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


_ORDER_KINDS = {"order_id": "string", "order_date": "date", "customer_id": "string", "status": "string",
                "quantity": "int", "price": "double", "product_sku": "string", "notes": "string",
                "channel": "string", "source_file": "string", "ingested_at": "ts", "line_no": "long"}
_CUSTOMER_KINDS = {"customer_id": "string", "name": "string", "email": "string", "phone": "string",
                   "signup_date": "date", "city": "string", "state": "string", "extra_info": "string",
                   "source_file": "string", "ingested_at": "ts", "line_no": "long"}

REQUIRED_CHECK_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing(c, k)}) AS BIGINT) AS missing_count, "
    f"{pct(f'count(*) FILTER (WHERE {_missing(c, k)})', 'count(*)')} AS missing_pct FROM {feed} "
    f"WHERE EXISTS (SELECT 1 FROM column_policies WHERE table_name = '{contract}' "
    f"AND column_name = '{c}' AND required)"
    for feed, contract, kinds in (("order_feed", "bronze.orders", _ORDER_KINDS),
                                  ("customer_feed", "bronze.customers", _CUSTOMER_KINDS))
    for c, k in kinds.items()) + ") WHERE missing_count > 0"

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, '{key}' AS key_column, "
    f"CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT {key}, count(*) AS n FROM {feed} GROUP BY {key})"
    for feed, key in (("order_feed", "order_id"), ("customer_feed", "customer_id")))

INVALID_VALUES_SQL = """
SELECT * FROM (
  SELECT 'negative_quantity' AS rule, 'quantity' AS column_name,
         CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS row_count FROM order_feed
  UNION ALL SELECT 'zero_quantity', 'quantity', CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) FROM order_feed
  UNION ALL SELECT 'negative_price', 'price',
         CAST(count(*) FILTER (WHERE price < 0 AND NOT isnan(price)) AS BIGINT) FROM order_feed
  UNION ALL SELECT 'zero_price', 'price', CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) FROM order_feed)
WHERE row_count > 0"""

FUTURE_DATES_SQL = """
SELECT 'order_feed' AS table_name, 'order_date' AS column_name,
       CAST(count(*) FILTER (WHERE order_date > DATE '2025-01-01') AS BIGINT) AS future_count FROM order_feed
UNION ALL
SELECT 'customer_feed', 'signup_date',
       CAST(count(*) FILTER (WHERE signup_date > DATE '2025-01-01') AS BIGINT) FROM customer_feed"""

SIGMA_OUTLIERS_SQL = """
WITH v AS (SELECT price FROM order_feed WHERE price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT avg(price) AS mean_price, stddev_samp(price) AS stddev_price FROM v),
t AS (SELECT *, CASE WHEN stddev_price IS NULL OR stddev_price = 0 THEN NULL
                     ELSE mean_price + 3 * stddev_price END AS threshold FROM s)
SELECT mean_price, stddev_price, threshold,
       CAST((SELECT count(*) FROM v WHERE v.price > t.threshold) AS BIGINT) AS outlier_count FROM t"""


def _report_sql(table: str, feed: str, required: list[str], kinds: dict, key: str, orders: bool,
                by: str | None = None) -> str:
    grp = f"{by}, " if by else ""
    group_by = f" GROUP BY {by}" if by else ""
    join_on = f" USING ({by})" if by else " ON TRUE"
    nulls = " + ".join(f"count(*) FILTER (WHERE {_missing(c, kinds[c])})" for c in required)
    complete = " AND ".join(f"NOT {_missing(c, kinds[c])}" for c in required)
    src = f"(SELECT *, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS slice FROM {feed})" if by else feed
    inv = ""
    if orders:
        inv = """,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity,
       CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_quantity,
       CAST(count(*) FILTER (WHERE price < 0 AND NOT isnan(price)) AS BIGINT) AS negative_price,
       CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS zero_price,
       CAST(count(*) FILTER (WHERE order_date > DATE '2025-01-01') AS BIGINT) AS future_dates"""
    else:
        inv = """,
       CAST(NULL AS BIGINT) AS negative_quantity, CAST(NULL AS BIGINT) AS zero_quantity,
       CAST(NULL AS BIGINT) AS negative_price, CAST(NULL AS BIGINT) AS zero_price,
       CAST(NULL AS BIGINT) AS future_dates"""
    miss_cols = ", ".join(f"CAST(count(*) FILTER (WHERE {_missing(c, kinds[c])}) AS BIGINT) AS m_{c}"
                          for c in required)
    main = f"""SELECT {grp}CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE {complete}) AS BIGINT) AS complete_rows,
       CAST({nulls} AS BIGINT) AS null_issues, {miss_cols}{inv}
FROM {src} x{group_by}"""
    dup = f"""SELECT {grp}CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys
FROM (SELECT {grp}{key}, count(*) AS n FROM {src} y GROUP BY {grp}{key}) z{group_by}"""
    if orders:
        out = f"""SELECT {grp}CAST(count(*) FILTER (WHERE p.price > s.th) AS BIGINT) AS price_outliers
FROM (SELECT {grp}price FROM {src} w WHERE price IS NOT NULL AND NOT isnan(price)) p
JOIN (SELECT {grp}CASE WHEN stddev_samp(price) IS NULL OR stddev_samp(price) = 0 THEN NULL
              ELSE avg(price) + 3 * stddev_samp(price) END AS th
      FROM {src} v WHERE price IS NOT NULL AND NOT isnan(price){group_by}) s{join_on}{group_by}"""
    else:
        out = "SELECT CAST(NULL AS BIGINT) AS price_outliers"
    return f"""SELECT '{table}' AS table_name, m.*, d.duplicate_keys, o.price_outliers,
       m.total_rows - m.null_issues AS valid_rows,
       {pct('m.total_rows - m.null_issues', 'm.total_rows')} AS quality_score
FROM ({main}) m JOIN ({dup}) d{join_on} LEFT JOIN ({out}) o{join_on}"""


_REPORT_COLS = ("table_name, total_rows, valid_rows, complete_rows, quality_score, null_issues, "
                "duplicate_keys, negative_quantity, zero_quantity, negative_price, zero_price, "
                "future_dates, price_outliers")
_ORDER_REQ = ["order_id", "customer_id", "order_date", "quantity", "price"]

BRONZE_QUALITY_REPORTS_SQL = (
    f"SELECT {_REPORT_COLS} FROM ("
    + _report_sql("customers", "customer_feed", ["customer_id", "name", "email"], _CUSTOMER_KINDS,
                  "customer_id", False)
    + f") UNION ALL SELECT {_REPORT_COLS} FROM ("
    + _report_sql("orders", "order_feed", _ORDER_REQ, _ORDER_KINDS, "order_id", True) + ")")

QUALITY_TRIAGE_SQL = "WITH r AS (" + _report_sql("orders", "order_feed", _ORDER_REQ, _ORDER_KINDS,
                                                 "order_id", True, by="slice") + """)
SELECT slice, total_rows, quality_score,
       CASE WHEN quality_score >= 90 THEN 'excellent' WHEN quality_score >= 70 THEN 'acceptable'
            ELSE 'significant_issues' END AS grade,
       CAST((m_order_id > 0)::INT + (m_customer_id > 0)::INT + (m_order_date > 0)::INT
            + (m_quantity > 0)::INT + (m_price > 0)::INT + (duplicate_keys > 0)::INT AS INT) AS critical_issues,
       CAST((negative_quantity > 0)::INT + (zero_quantity > 0)::INT + (negative_price > 0)::INT
            + (zero_price > 0)::INT + (future_dates > 0)::INT + (coalesce(price_outliers, 0) > 0)::INT AS INT)
         AS warnings,
       CASE WHEN m_order_id + m_customer_id + m_order_date + m_quantity + m_price > 0 THEN 'validate_missing'
            WHEN duplicate_keys > 0 THEN 'deduplicate'
            WHEN negative_quantity + zero_quantity + negative_price + zero_price + future_dates > 0
              THEN 'validate_values'
            WHEN coalesce(price_outliers, 0) > 0 THEN 'cap_outliers' END AS priority_action
FROM r"""


def _gate_sql(layer: str, table: str, rel: str, required: list[str], kinds: dict, target: float) -> str:
    miss = " + ".join(f"count(*) FILTER (WHERE {_missing(c, kinds[c])})" for c in required)
    score = pct(f"count(*) - ({miss})", "count(*)")
    return (f"SELECT '{layer}' AS layer, '{table}' AS table_name, {score} AS quality_score, "
            f"CAST({target} AS DOUBLE) AS target, coalesce({score} >= {target}, false) AS passed FROM {rel}")


QUALITY_GATE_SQL = "WITH" + SILVER_ORDERS + "\n" + " UNION ALL ".join([
    _gate_sql("bronze", "customers", "customer_feed", ["customer_id", "name", "email"], _CUSTOMER_KINDS, 70.0),
    _gate_sql("bronze", "orders", "order_feed", _ORDER_REQ, _ORDER_KINDS, 65.0),
    _gate_sql("silver", "customers", "silver_customers", ["customer_id", "name", "email"], _CUSTOMER_KINDS, 95.0),
    _gate_sql("silver", "orders", "silver_orders", _ORDER_REQ, _ORDER_KINDS, 90.0),
])

SKU_PRICE_OUTLIERS_SQL = """
WITH v AS (SELECT product_sku, price FROM order_feed
           WHERE product_sku IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT product_sku, CAST(count(*) AS BIGINT) AS rows, avg(price) AS mean_price,
             stddev_samp(price) AS stddev_price, max(price) AS max_price FROM v GROUP BY product_sku),
o AS (SELECT s.*, CAST(count(*) FILTER (WHERE s.stddev_price IS NOT NULL AND s.stddev_price <> 0
                        AND abs(v.price - s.mean_price) > 3 * s.stddev_price) AS BIGINT) AS outlier_rows
      FROM v JOIN s USING (product_sku)
      GROUP BY s.product_sku, s.rows, s.mean_price, s.stddev_price, s.max_price)
SELECT product_sku, rows, mean_price, stddev_price, outlier_rows, max_price FROM o WHERE outlier_rows > 0"""

LINEAGE_STAMP_SQL = _BASE + """
SELECT order_id, 'silver' AS source_layer, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS transformation_date,
       '1.0.0' AS pipeline_version FROM silver_orders_base"""

_SUBJECTS = """
subjects AS (SELECT DISTINCT upper(trim(customer_id, ' ')) AS sid FROM privacy_requests
             WHERE lower(trim(request_type, ' ')) = '{kind}' AND status <> 'rejected')"""

ERASE_SUBJECTS_SQL = "WITH" + _SUBJECTS.format(kind="erasure") + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, "
    f"CAST(count(*) FILTER (WHERE upper(trim(customer_id, ' ')) IN (SELECT sid FROM subjects)) AS BIGINT) "
    f"AS rows_removed, CAST(count(*) FILTER (WHERE customer_id IS NULL OR upper(trim(customer_id, ' ')) "
    f"NOT IN (SELECT sid FROM subjects)) AS BIGINT) AS rows_after FROM {t}"
    for t in ("customer_feed", "order_feed", "consent_events"))

SUBJECT_EXPORT_SQL = "WITH" + _SUBJECTS.format(kind="access") + """,
c AS (SELECT upper(trim(customer_id, ' ')) AS sid, count(*) AS n, min(ingested_at) AS f FROM customer_feed
      WHERE upper(trim(customer_id, ' ')) IN (SELECT sid FROM subjects) GROUP BY 1),
o AS (SELECT upper(trim(customer_id, ' ')) AS sid, count(*) AS n, min(ingested_at) AS f FROM order_feed
      WHERE upper(trim(customer_id, ' ')) IN (SELECT sid FROM subjects) GROUP BY 1),
e AS (SELECT upper(trim(customer_id, ' ')) AS sid, count(*) AS n, min(recorded_at) AS f FROM consent_events
      WHERE upper(trim(customer_id, ' ')) IN (SELECT sid FROM subjects) GROUP BY 1),
ids AS (SELECT sid FROM c UNION SELECT sid FROM o UNION SELECT sid FROM e)
SELECT ids.sid AS customer_id, CAST(coalesce(c.n, 0) AS BIGINT) AS customer_rows,
       CAST(coalesce(o.n, 0) AS BIGINT) AS order_rows, CAST(coalesce(e.n, 0) AS BIGINT) AS consent_rows,
       least(c.f, o.f, e.f) AS first_seen
FROM ids LEFT JOIN c USING (sid) LEFT JOIN o USING (sid) LEFT JOIN e USING (sid)"""

_PREF = "replace(lower(trim(preference, ' ')), '-', '_')"

CONSENT_CURRENT_STATE_SQL = f"""
WITH p AS (SELECT customer_id, channel, recorded_at, {_PREF} AS pref FROM consent_events
           WHERE preference IS NOT NULL)
SELECT customer_id, channel,
       arg_max(pref, (epoch_us(recorded_at), CASE WHEN pref = 'opt_out' THEN 1 ELSE 0 END)) AS preference,
       max(recorded_at) AS recorded_at, CAST(count(*) AS BIGINT) AS event_count
FROM p GROUP BY customer_id, channel"""

_OPT_OUTS = f"""
opt_outs AS (
  SELECT customer_id FROM (
    SELECT customer_id,
           arg_max({_PREF}, (epoch_us(recorded_at), CASE WHEN {_PREF} = 'opt_out' THEN 1 ELSE 0 END)) AS pref
    FROM consent_events WHERE preference IS NOT NULL AND channel IN ('email', 'all') GROUP BY customer_id)
  WHERE pref = 'opt_out')"""

OPT_OUT_FILTER_SQL = "WITH" + SILVER_CUSTOMERS + "," + _OPT_OUTS + """
SELECT customer_id, name, email FROM silver_customers
WHERE customer_id NOT IN (SELECT customer_id FROM opt_outs)"""

MARKETING_AUDIENCE_SQL = "WITH" + SILVER_CUSTOMERS + "," + _OPT_OUTS + """
SELECT customer_id, email FROM silver_customers
WHERE customer_id NOT IN (SELECT customer_id FROM opt_outs)
  AND email IS NOT NULL AND email <> ''
  AND upper(trim(customer_id, ' ')) NOT IN (
    SELECT upper(trim(customer_id, ' ')) FROM privacy_requests WHERE lower(trim(request_type, ' ')) = 'erasure')"""

CUSTOMER_360_SQL = _WITH_CUSTOMERS + CUSTOMER_METRICS + "," + _OPT_OUTS + """
SELECT c.customer_id, c.name, c.email, c.state, coalesce(m.total_spent, 0.0) AS total_spent,
       CAST(coalesce(m.order_count, 0) AS BIGINT) AS order_count, m.last_order_date, m.customer_segment,
       c.customer_id IN (SELECT customer_id FROM opt_outs) AS email_opted_out,
       upper(trim(c.customer_id, ' ')) IN (SELECT upper(trim(customer_id, ' ')) FROM privacy_requests)
         AS has_privacy_request
FROM silver_customers c LEFT JOIN customer_metrics m USING (customer_id)"""

RETENTION_POLICY_SQL = _BASE + MONTHLY_REVENUE + """,
l AS (
  SELECT 'bronze' AS layer, CASE WHEN order_date IS NULL THEN 'unknown'
              WHEN order_date >= DATE '2025-06-30' - INTERVAL 84 MONTH THEN 'active' ELSE 'expired' END AS s
  FROM order_feed
  UNION ALL
  SELECT 'silver', CASE WHEN order_date >= DATE '2025-06-30' - INTERVAL 36 MONTH THEN 'active' ELSE 'expired' END
  FROM silver_orders_base
  UNION ALL
  SELECT 'gold', CASE WHEN CAST(month || '-01' AS DATE) >= DATE '2025-06-30' - INTERVAL 12 MONTH THEN 'active'
                      WHEN CAST(month || '-01' AS DATE) >= DATE '2025-06-30' - INTERVAL 36 MONTH THEN 'archive'
                      ELSE 'expired' END
  FROM monthly_revenue)
SELECT layer, s AS retention_status, CAST(count(*) AS BIGINT) AS row_count FROM l GROUP BY 1, 2"""


def _pii_col(c: str) -> str:
    v = f"trim({c}, ' \t')"
    present = f"{c} IS NOT NULL AND {v} <> ''"
    email = f"regexp_matches({v}, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')"
    phone = (f"regexp_matches({v}, '^\\+?[0-9 ()\\-]+$') AND "
             f"length(regexp_replace({v}, '[^0-9]', '', 'g')) BETWEEN 7 AND 15")
    cid = f"regexp_matches({v}, '^C[0-9]{{12}}$')"
    return f"""SELECT '{c}' AS column_name,
  coalesce(count(*) FILTER (WHERE {present} AND {email}) / nullif(count(*) FILTER (WHERE {present}), 0), 0.0) AS e,
  coalesce(count(*) FILTER (WHERE {present} AND {phone}) / nullif(count(*) FILTER (WHERE {present}), 0), 0.0) AS p,
  coalesce(count(*) FILTER (WHERE {present} AND {cid}) / nullif(count(*) FILTER (WHERE {present}), 0), 0.0) AS i
FROM customer_feed"""


PII_SCAN_SQL = "WITH s AS (" + " UNION ALL ".join(
    _pii_col(c) for c in ("customer_id", "name", "email", "phone", "city", "state", "extra_info", "source_file")
) + """),
d AS (SELECT *, CASE WHEN greatest(e, p, i) < 0.5 THEN 'none' WHEN e = greatest(e, p, i) THEN 'email'
                     WHEN p = greatest(e, p, i) THEN 'phone' ELSE 'customer_id' END AS detected FROM s)
SELECT column_name, CAST(e AS DOUBLE) AS email_share, CAST(p AS DOUBLE) AS phone_share,
       CAST(i AS DOUBLE) AS id_share, detected,
       CASE WHEN detected IN ('email', 'phone') THEN 'Highly Confidential'
            WHEN detected = 'customer_id' THEN 'Confidential' ELSE 'General' END AS sensitivity
FROM d"""

ROLE_VIEW_SQL = "WITH" + SILVER_CUSTOMERS + """
SELECT customer_id, name, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone, signup_date, city, state
FROM silver_customers WHERE state = 'TX'"""

ACCESS_AUDIT_SQL = """
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM access_log) WHERE rn = 1),
pii AS (SELECT table_name, list(column_name) AS cols FROM column_policies WHERE is_pii GROUP BY table_name),
f AS (SELECT ev.user_id, lower(ev.action) AS a, ev.succeeded,
             coalesce(ev.succeeded AND lower(ev.action) IN ('read', 'export')
                      AND len(list_intersect(ev.columns_read, pii.cols)) > 0, false) AS is_pii
      FROM ev LEFT JOIN pii USING (table_name)),
u AS (SELECT user_id, CAST(count(*) AS BIGINT) AS total_events,
             CAST(count(*) FILTER (WHERE is_pii) AS BIGINT) AS pii_reads,
             CAST(count(*) FILTER (WHERE NOT succeeded) AS BIGINT) AS failed_attempts,
             CAST(count(*) FILTER (WHERE a = 'delete') AS BIGINT) AS deletions FROM f GROUP BY user_id),
s AS (SELECT avg(pii_reads) AS m, stddev_samp(pii_reads) AS sd FROM u)
SELECT u.*, coalesce(s.sd IS NOT NULL AND s.sd <> 0 AND u.pii_reads > s.m + 3 * s.sd, false) AS unusual_pii
FROM u, s"""

ACCESS_SESSIONS_SQL = """
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM access_log) WHERE rn = 1),
pii AS (SELECT table_name, list(column_name) AS cols FROM column_policies WHERE is_pii GROUP BY table_name),
f AS (SELECT ev.user_id, ev.event_ts, ev.succeeded,
             coalesce(ev.succeeded AND lower(ev.action) IN ('read', 'export')
                      AND len(list_intersect(ev.columns_read, pii.cols)) > 0, false) AS is_pii
      FROM ev LEFT JOIN pii USING (table_name)),
g AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev FROM f),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE is_pii) AS BIGINT) AS pii_reads,
       CAST(count(*) FILTER (WHERE NOT succeeded) AS BIGINT) AS failed
FROM s GROUP BY user_id, sid"""

_ERASED = "WITH" + _SUBJECTS.format(kind="erasure") + """,
cf AS (SELECT * FROM customer_feed WHERE customer_id IS NULL OR upper(trim(customer_id, ' ')) NOT IN (SELECT sid FROM subjects)),
of AS (SELECT * FROM order_feed WHERE customer_id IS NULL OR upper(trim(customer_id, ' ')) NOT IN (SELECT sid FROM subjects)),
ce AS (SELECT * FROM consent_events WHERE upper(trim(customer_id, ' ')) NOT IN (SELECT sid FROM subjects))"""

_ERASED_LAYERS = (SILVER_ORDERS + CUSTOMER_METRICS).replace("FROM order_feed", "FROM of").replace(
    "FROM customer_feed", "FROM cf")


def _remaining(name: str, rel: str) -> str:
    return (f"SELECT '{name}' AS table_name, CAST(count(*) FILTER (WHERE upper(trim(customer_id, ' ')) IN "
            f"(SELECT sid FROM subjects)) AS BIGINT) AS remaining_rows, CAST(count(*) AS BIGINT) AS rows_after "
            f"FROM {rel}")


ERASURE_VERIFICATION_SQL = _ERASED + "," + _ERASED_LAYERS + "\n" + " UNION ALL ".join([
    _remaining("bronze.customers", "cf"), _remaining("bronze.orders", "of"),
    _remaining("bronze.consent_events", "ce"), _remaining("silver.customers", "silver_customers"),
    _remaining("silver.orders", "silver_orders"), _remaining("gold.customer_metrics", "customer_metrics"),
])

_CUST_COLS = ("customer_id, name, email, phone, signup_date, city, state, extra_info, "
              "source_file, ingested_at, line_no")

CUSTOMER_CURRENT_STATE_SQL = f"""
SELECT {_CUST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL AND customer_id <> '')
WHERE rn = 1"""

SCD2 = """
scd AS (
  SELECT customer_id, name, email, phone, city, state, signup_date, ingested_at, source_file, line_no,
         row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone,
         lag(city) OVER w AS p_city, lag(state) OVER w AS p_state
  FROM customer_feed WHERE customer_id IS NOT NULL AND customer_id <> ''
  WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at, source_file, line_no)),
opened AS (
  SELECT * FROM scd WHERE rn = 1 OR name IS DISTINCT FROM p_name OR email IS DISTINCT FROM p_email
     OR phone IS DISTINCT FROM p_phone OR city IS DISTINCT FROM p_city OR state IS DISTINCT FROM p_state),
history AS (
  SELECT customer_id, name, email, phone, city, state, signup_date, ingested_at AS effective_from,
         lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at, source_file, line_no)
           AS effective_to
  FROM opened)"""

SCD2_HISTORY_SQL = "WITH" + SCD2 + """
SELECT *, effective_to IS NULL AS is_current FROM history"""

SNAPSHOT_AS_OF_SQL = "WITH" + SCD2 + """
SELECT * FROM history WHERE effective_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND (effective_to IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < effective_to)"""


def _snap_sql(name: str, t: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND customer_id <> '' AND ingested_at < TIMESTAMPTZ '{t}')
  WHERE rn = 1 AND upper(trim(customer_id, ' ')) NOT IN (
    SELECT upper(trim(customer_id, ' ')) FROM privacy_requests
    WHERE lower(trim(request_type, ' ')) = 'erasure' AND received_at < TIMESTAMPTZ '{t}'))"""


CHANGE_CAPTURE_SQL = ("WITH" + _snap_sql("b", "2023-01-01 00:00:00+00") + ","
                      + _snap_sql("a", "2024-01-01 00:00:00+00") + """
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'insert' WHEN a.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type
FROM b FULL JOIN a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone
   OR a.signup_date IS DISTINCT FROM b.signup_date OR a.city IS DISTINCT FROM b.city
   OR a.state IS DISTINCT FROM b.state OR a.extra_info IS DISTINCT FROM b.extra_info""")

_OCOLS = ("order_id, order_date, customer_id, status, quantity, price, product_sku, notes, channel, "
          "source_file, ingested_at, line_no")

INCREMENTAL_ORDER_REFRESH_SQL = "WITH" + VALID_ORDERS + f""",
t0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY ingested_at, source_file, line_no) AS rn
                      FROM valid_orders WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1),
hwm AS (SELECT max(ingested_at) AS m FROM t0),
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                  ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
                       FROM valid_orders WHERE ingested_at > (SELECT m FROM hwm)
                          OR (SELECT m FROM hwm) IS NULL) WHERE rn = 1),
merged AS (SELECT {_OCOLS} FROM t0 WHERE order_id NOT IN (SELECT order_id FROM inc)
           UNION ALL SELECT {_OCOLS} FROM inc)
SELECT order_id, order_date, customer_id, lower(trim(status, ' ')) AS status, quantity, price, product_sku,
       notes, channel, source_file, ingested_at, line_no,
       CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) AS DOUBLE) AS line_total
FROM merged"""

_REJECTED = """(order_id IS NULL OR order_id = '' OR customer_id IS NULL OR customer_id = ''
  OR order_date IS NULL OR quantity IS NULL OR quantity <= 0 OR price IS NULL OR isnan(price) OR price < 0
  OR order_date > DATE '2025-01-01')"""

BATCH_METRICS_SQL = f"""
WITH f AS (SELECT *, date_diff('day', order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS lag FROM order_feed),
g AS (SELECT source_file, CAST(count(*) AS BIGINT) AS rows_ingested,
             CAST(count(*) FILTER (WHERE {_REJECTED}) AS BIGINT) AS rows_rejected,
             count(*) FILTER (WHERE order_id IS NOT NULL AND order_id <> '' AND customer_id IS NOT NULL
               AND customer_id <> '' AND order_date IS NOT NULL AND status IS NOT NULL AND status <> ''
               AND quantity IS NOT NULL AND price IS NOT NULL
               AND product_sku IS NOT NULL AND product_sku <> '') AS c,
             avg(lag) AS avg_lag_days, CAST(max(lag) AS INT) AS max_lag_days
      FROM f GROUP BY source_file)
SELECT source_file, rows_ingested, rows_rejected, {pct('c', 'rows_ingested')} AS completeness_pct,
       avg_lag_days, max_lag_days FROM g"""

LATE_ARRIVALS_SQL = f"""
WITH f AS (SELECT *, date_diff('day', order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS lag
           FROM order_feed WHERE order_date IS NOT NULL AND order_date <= DATE '2025-01-01'),
g AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_rows,
             CAST(count(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows, CAST(max(lag) AS INT) AS max_lag_days
      FROM f GROUP BY 1)
SELECT month, total_rows, late_rows, {pct('late_rows', 'total_rows')} AS late_pct, max_lag_days FROM g"""

_PUB = (SILVER_ORDERS_BASE + MONTHLY_REVENUE).replace("FROM order_feed", "FROM pub_feed")
GOLD_RESTATEMENT_SQL = ("WITH pub_feed AS (SELECT * FROM order_feed WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),"
                        + _PUB.replace("silver_orders_base", "p_silver").replace("completed", "p_completed")
                        .replace("monthly_revenue", "p_monthly").replace("valid_orders", "p_valid")
                        + "," + SILVER_ORDERS_BASE + MONTHLY_REVENUE + """
SELECT coalesce(c.month, p.month) AS month, p.revenue AS published_revenue, c.revenue AS current_revenue,
       CAST(coalesce(p.order_count, 0) AS BIGINT) AS published_orders,
       CAST(coalesce(c.order_count, 0) AS BIGINT) AS current_orders,
       CAST(CAST(coalesce(c.revenue, 0) AS DECIMAL(18,2)) - CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS DOUBLE)
         AS revenue_delta
FROM p_monthly p FULL JOIN monthly_revenue c ON p.month = c.month""")

FILE_RECONCILIATION_SQL = "WITH" + SILVER_ORDERS_BASE + """,
k AS (SELECT source_file, count(*) AS kept FROM silver_orders_base GROUP BY source_file),
l AS (SELECT source_file, CAST(count(*) AS BIGINT) AS rows_in,
             CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS repeated_lines,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM order_feed GROUP BY source_file)
SELECT l.source_file, l.rows_in, CAST(coalesce(k.kept, 0) AS BIGINT) AS rows_kept,
       CAST(l.rows_in - coalesce(k.kept, 0) AS BIGINT) AS rows_rejected, l.repeated_lines,
       l.first_ingested_at, l.last_ingested_at
FROM l LEFT JOIN k USING (source_file)"""

ORDER_REJECTS_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id' END,
      CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id' END,
      CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
      CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN price IS NULL OR isnan(price) OR price < 0 THEN 'bad_price' END,
      CASE WHEN order_date IS NULL OR order_date > DATE '2025-01-01' THEN 'future_date' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM order_feed),
d AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, source_file, line_no) AS rn
      FROM r WHERE len(reasons) = 0)
SELECT {_OCOLS}, reasons FROM r WHERE len(reasons) > 0
UNION ALL SELECT {_OCOLS}, ['duplicate'] FROM d WHERE rn > 1"""

IMPUTE_DEFAULTS_SQL = f"""
SELECT customer_id, name, email,
       CASE WHEN phone IS NULL OR phone = '' THEN 'unknown' ELSE phone END AS phone, signup_date,
       CASE WHEN city IS NULL OR city = '' THEN 'unknown' ELSE city END AS city,
       CASE WHEN state IS NULL OR state = '' THEN 'unknown' ELSE state END AS state,
       extra_info, source_file, ingested_at, line_no
FROM customer_feed"""

BEST_RECORD_CUSTOMERS_SQL = f"""
WITH k AS (SELECT *, CASE WHEN lower(trim(email, ' ')) <> '' THEN lower(trim(email, ' ')) END AS match_key,
                  (customer_id IS NOT NULL AND customer_id <> '')::INT + (name IS NOT NULL AND name <> '')::INT
                  + (email IS NOT NULL AND email <> '')::INT + (phone IS NOT NULL AND phone <> '')::INT
                  + (signup_date IS NOT NULL)::INT + (city IS NOT NULL AND city <> '')::INT
                  + (state IS NOT NULL AND state <> '')::INT AS score
           FROM customer_feed),
b AS (SELECT *, row_number() OVER (PARTITION BY match_key ORDER BY score DESC, ingested_at, source_file, line_no) AS rn
      FROM k WHERE match_key IS NOT NULL)
SELECT {_CUST_COLS}, match_key FROM b WHERE rn = 1
UNION ALL SELECT {_CUST_COLS}, match_key FROM k WHERE match_key IS NULL"""

CAP_PRICE_OUTLIERS_SQL = "WITH" + SILVER_ORDERS_BASE + """,
c AS (SELECT quantile_cont(price, 0.99) AS price_cap FROM silver_orders_base)
SELECT order_id, least(price, price_cap) AS price,
       CASE WHEN price <= price_cap THEN line_total ELSE quantity * price_cap END AS line_total, price_cap
FROM silver_orders_base, c"""

STATUS_DISTRIBUTION_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS row_count FROM order_feed GROUP BY status"""


#: The order feed read back from CSV: exactly the input rows.
CSV_ROUND_TRIP_SQL = "SELECT * FROM order_feed"

#: A clustered rewrite holds exactly the Silver orders.
CLUSTERED_WRITE_SQL = SILVER_ORDERS_SQL


def _count_of(layer: str, table: str, sql: str) -> str:
    return (f"SELECT '{layer}' AS layer, '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
            f"FROM ({sql})")


LAYERED_REFRESH_SQL = " UNION ALL ".join([
    _count_of("bronze", "customers", "SELECT * FROM customer_feed"),
    _count_of("bronze", "orders", "SELECT * FROM order_feed"),
    _count_of("silver", "customers", SILVER_CUSTOMERS_SQL),
    _count_of("silver", "orders", SILVER_ORDERS_SQL),
    _count_of("gold", "monthly_revenue", GOLD_MONTHLY_REVENUE_SQL),
    _count_of("gold", "customer_metrics", GOLD_CUSTOMER_METRICS_SQL),
    _count_of("gold", "repeat_customer_rate", GOLD_REPEAT_CUSTOMER_RATE_SQL),
])


def _segment_sql(n: str) -> str:
    return (f"CASE WHEN {n} >= 5 THEN 'VIP' WHEN {n} >= 3 THEN 'Regular' "
            f"WHEN {n} = 2 THEN 'Repeat' ELSE 'One-time' END")


SEGMENT_MIGRATION_SQL = _BASE + f""",
cm AS (SELECT customer_id, month, count(*) AS n FROM completed GROUP BY customer_id, month),
run AS (SELECT month, n, sum(n) OVER (PARTITION BY customer_id ORDER BY month
                                      ROWS UNBOUNDED PRECEDING) AS after_n FROM cm),
moves AS (SELECT month,
                 CASE WHEN after_n - n > 0 THEN {_segment_sql('after_n - n')} END AS from_segment,
                 {_segment_sql('after_n')} AS to_segment FROM run)
SELECT month, from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers
FROM moves WHERE from_segment IS DISTINCT FROM to_segment
GROUP BY month, from_segment, to_segment"""

CUSTOMER_LIFETIME_VALUE_SQL = _BASE + """,
d AS (SELECT customer_id, order_date, sum(CAST(line_total AS DECIMAL(18,2))) AS rev, count(*) AS n
      FROM completed GROUP BY customer_id, order_date),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM d GROUP BY customer_id)
SELECT d.customer_id, f.first_order_date,
       CAST(sum(n) AS BIGINT) AS orders_to_date, CAST(sum(rev) AS DOUBLE) AS revenue_to_date,
       CAST(coalesce(sum(n) FILTER (WHERE date_diff('day', f.first_order_date, d.order_date) < 90), 0) AS BIGINT)
         AS orders_first_90d,
       CAST(coalesce(sum(rev) FILTER (WHERE date_diff('day', f.first_order_date, d.order_date) < 90), 0) AS DOUBLE)
         AS revenue_first_90d,
       CAST(coalesce(sum(n) FILTER (WHERE date_diff('day', f.first_order_date, d.order_date) < 365), 0) AS BIGINT)
         AS orders_first_365d,
       CAST(coalesce(sum(rev) FILTER (WHERE date_diff('day', f.first_order_date, d.order_date) < 365), 0) AS DOUBLE)
         AS revenue_first_365d
FROM d JOIN f USING (customer_id)
GROUP BY d.customer_id, f.first_order_date"""


LATE_REVENUE_BY_FILE_SQL = _BASE + """
SELECT source_file, month, CAST(count(*) AS BIGINT) AS late_orders,
       CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS late_revenue
FROM completed WHERE strftime(timezone('UTC', ingested_at), '%Y-%m') > month
GROUP BY source_file, month"""

CONSENT_CONFLICTS_SQL = f"""
WITH p AS (SELECT customer_id, channel, recorded_at, date_trunc('second', recorded_at) AS recorded_second,
                  {_PREF} AS pref
           FROM consent_events WHERE preference IS NOT NULL)
SELECT customer_id, channel, recorded_second, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE pref = 'opt_in') AS BIGINT) AS opt_ins,
       CAST(count(*) FILTER (WHERE pref = 'opt_out') AS BIGINT) AS opt_outs,
       arg_max(pref, (epoch_us(recorded_at), CASE WHEN pref = 'opt_out' THEN 1 ELSE 0 END)) AS resolved_preference
FROM p GROUP BY customer_id, channel, recorded_second
HAVING count(DISTINCT pref) > 1"""


CATALOG_COVERAGE_SQL = _BASE + f"""
SELECT month, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE p.product_sku IS NULL) AS BIGINT) AS uncatalogued_orders,
       CAST(coalesce(sum(CAST(line_total AS DECIMAL(18,2))) FILTER (WHERE p.product_sku IS NULL), 0) AS DOUBLE)
         AS uncatalogued_revenue,
       {pct('count(*) FILTER (WHERE p.product_sku IS NULL)', 'count(*)')} AS uncatalogued_pct
FROM completed c LEFT JOIN products p ON c.product_sku = p.product_sku
GROUP BY month"""


ORDERS_WITH_CUSTOMER_AS_OF_SQL = "WITH" + SILVER_ORDERS_BASE + "," + SCD2 + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_from, effective_to NULLS LAST) AS n FROM history)
SELECT o.order_id, o.order_date, o.customer_id, o.status, o.line_total, h.name, h.email, h.city, h.state,
       h.effective_from AS version_from
FROM silver_orders_base o LEFT JOIN numbered h ON h.customer_id = o.customer_id AND h.n = (
  SELECT max(n) FROM numbered v WHERE v.customer_id = o.customer_id
     AND v.effective_from < timezone('UTC', CAST(o.order_date + 1 AS TIMESTAMP)))"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + SILVER_ORDERS_BASE + """,
b AS (SELECT DISTINCT order_id, upper(trim(product_sku, ' ')) AS sku FROM order_lines
      WHERE quantity > 0 AND trim(product_sku, ' ') <> '' AND order_id IN (SELECT order_id FROM completed)),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS t FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL)
SELECT sku_a, sku_b, CAST(t AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a, CAST(c.n AS BIGINT) AS orders_b,
       CAST(t AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.sku = sku_a JOIN n c ON c.sku = sku_b"""


def _edits(word: str) -> str:
    return f"CAST(levenshtein(status, '{word}') BETWEEN 1 AND 2 AS INT)"


_STATUSES = ("complete", "pending", "cancelled", "shipped", "returned")
REPROCESS_MISSPELLED_STATUSES_SQL = "WITH" + SILVER_ORDERS_BASE + f""",
r AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(line_total AS DECIMAL(18,2)) AS total, status = 'complete' AS was,
             CASE WHEN {' + '.join(map(_edits, _STATUSES))} = 1 THEN levenshtein(status, 'complete') BETWEEN 1 AND 2
                  ELSE status = 'complete' END AS now
      FROM silver_orders_base)
SELECT month, CAST(coalesce(sum(total) FILTER (WHERE was), 0) AS DOUBLE) AS revenue_before, CAST(sum(total) AS DOUBLE) AS revenue_after,
       count(*) FILTER (WHERE was) AS orders_before, count(*) AS orders_after
FROM r WHERE now GROUP BY month"""

INGEST_VOLUME_ALERTS_SQL = """
WITH f AS (SELECT 'orders' AS feed, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS d FROM order_feed
           UNION ALL SELECT 'customers', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) FROM customer_feed),
days AS (SELECT feed, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM f GROUP BY feed),
n AS (SELECT days.feed, days.d, count(f.d) AS n FROM days LEFT JOIN f ON f.feed = days.feed AND f.d = days.d GROUP BY ALL),
s AS (SELECT *, count(*) OVER w AS c, avg(n) OVER w AS m, stddev_samp(n) OVER w AS sd FROM n
      WINDOW w AS (PARTITION BY feed ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT feed, d AS ingest_day, n AS rows_received, CASE WHEN c = 28 THEN m END AS expected_rows,
       CASE WHEN n = 0 THEN 'missing' WHEN c < 28 OR sd = 0 THEN 'normal' WHEN n < m - 3 * sd THEN 'low'
            WHEN n > m + 3 * sd THEN 'high' ELSE 'normal' END AS alert
FROM s"""

COMPLIANCE_DASHBOARD_SQL = ("WITH" + SILVER_ORDERS_BASE + ", triage AS (" + QUALITY_TRIAGE_SQL + "), audit AS ("
                            + ACCESS_AUDIT_SQL[:ACCESS_AUDIT_SQL.index("u AS (")].replace("SELECT ev.user_id", "SELECT ev.event_ts, ev.user_id")
                            .rstrip().rstrip(",") + """ SELECT * FROM f),
e AS (SELECT strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) FILTER (WHERE is_pii) AS pii_reads,
             count(DISTINCT user_id) FILTER (WHERE is_pii) AS pii_users, count(*) FILTER (WHERE NOT succeeded) AS failed_attempts
      FROM audit GROUP BY 1),
q AS (SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n FROM privacy_requests
      WHERE lower(trim(request_type, ' ')) = 'erasure' GROUP BY 1),
m AS (SELECT month FROM e UNION SELECT month FROM q UNION SELECT slice FROM triage)
SELECT m.month, coalesce(pii_reads, 0) AS pii_reads, coalesce(pii_users, 0) AS pii_users, coalesce(failed_attempts, 0) AS failed_attempts,
       coalesce(q.n, 0) AS deletion_requests, triage.quality_score,
       (SELECT count(*) FROM silver_orders_base s
        WHERE CAST(s.ingested_at AT TIME ZONE 'UTC' AS DATE) < CAST(m.month || '-01' AS DATE) + INTERVAL 1 MONTH
          AND s.order_date < CAST(m.month || '-01' AS DATE) - INTERVAL 35 MONTH) AS retention_violations
FROM m LEFT JOIN e ON e.month = m.month LEFT JOIN q ON q.month = m.month LEFT JOIN triage ON triage.slice = m.month""")


def _issue_sql(table: str, column: str, issue: str, rule: str, count: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{issue}' AS issue_type, '{rule}' AS rule, "
            f"({count}) AS issue_count")


def _table_issues_sql(table: str, required: dict[str, str], key: str | None = None, numbers: tuple[str, ...] = ()) -> list[str]:
    rows = lambda where: f"SELECT count(*) FROM {table} WHERE {where}"
    found = [_issue_sql(table, c, "NULL_VALUES", "missing", rows(_missing(c, kind))) for c, kind in required.items()]
    if key:
        found.append(_issue_sql(table, key, "DUPLICATES", "duplicate",
                                f"SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"))
    for c in numbers:
        found += [_issue_sql(table, c, "INVALID_VALUE", "negative", rows(f"{c} < 0")),
                  _issue_sql(table, c, "INVALID_VALUE", "zero", rows(f"{c} = 0"))]
    if numbers:
        valid = f"(SELECT price FROM {table} WHERE NOT isnan(price))"
        found.append(_issue_sql(table, "price", "OUTLIER", "outlier",
                                f"SELECT count(*) FROM {valid} WHERE price > (SELECT CASE WHEN stddev_samp(price) > 0 "
                                f"THEN avg(price) + 3 * stddev_samp(price) END FROM {valid})"))
    return found


QUALITY_ISSUES_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    *_table_issues_sql("customer_feed", dict.fromkeys(("customer_id", "name", "email"), "string"), "customer_id"),
    *_table_issues_sql("order_feed", {c: _ORDER_KINDS[c] for c in _ORDER_REQ}, "order_id", ("quantity", "price")),
    *_table_issues_sql("order_lines", {"product_sku": "string", "quantity": "int", "price": "double"}, None, ("quantity", "price")),
    *_table_issues_sql("products", dict.fromkeys(("product_name", "category"), "string"), "product_sku"),
    *_table_issues_sql("consent_events", {"preference": "string"}, "consent_id"),
    *_table_issues_sql("access_log", {"ip_address": "string"}, "event_id"),
    _issue_sql("order_feed", "order_date", "INVALID_VALUE", "future",
               "SELECT count(*) FROM order_feed WHERE order_date > DATE '2025-01-01'"),
]) + ") WHERE issue_count > 0"

ORDER_TABLE_VERSIONS_SQL = "WITH" + VALID_ORDERS + """,
l AS (SELECT *, strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM valid_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, month ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS n FROM l),
c AS (SELECT month, CASE WHEN lower(trim(status, ' ')) = 'complete'
                        THEN CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,2)) ELSE 0 END AS total, order_id
      FROM r WHERE n = 1),
d AS (SELECT month, lag(order_id) OVER w IS NULL AS added, total - coalesce(lag(total) OVER w, 0) AS more
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY month)),
m AS (SELECT month, count(*) FILTER (WHERE added) AS i, count(*) FILTER (WHERE NOT added) AS u, sum(more) AS more FROM d GROUP BY month)
SELECT CAST(row_number() OVER (ORDER BY month) AS INT) AS version, month, i AS inserted_orders, u AS updated_orders,
       CAST(sum(i) OVER (ORDER BY month) AS BIGINT) AS total_orders, CAST(sum(more) OVER (ORDER BY month) AS DOUBLE) AS completed_revenue
FROM m"""

SILVER_ORDER_LINES_SQL = "WITH" + SILVER_ORDERS_BASE + """,
l AS (SELECT * REPLACE (nullif(upper(trim(product_sku, ' ')), '') AS product_sku)
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line) AS rn FROM order_lines) WHERE rn = 1)
SELECT order_id, line, o.order_date, o.customer_id, o.status, l.product_sku, p.product_name, p.category, l.quantity, l.price,
       CAST(CAST(l.quantity AS DECIMAL(10,0)) * CAST(l.price AS DECIMAL(18,2)) AS DOUBLE) AS line_total
FROM l JOIN silver_orders_base o USING (order_id) LEFT JOIN products p ON p.product_sku = l.product_sku
WHERE l.quantity > 0 AND l.price >= 0 AND NOT isnan(l.price)"""

CUSTOMER_MONTHLY_FEATURES_SQL = "WITH" + SILVER_ORDERS_BASE + """,
o AS (SELECT customer_id, order_date, CAST(line_total AS DECIMAL(18,2)) AS total,
             greatest(order_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS known FROM completed),
m AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT customer_id, strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE known < m) AS orders_to_date,
       CAST(sum(total) FILTER (WHERE known < m) AS DOUBLE) AS spent_to_date,
       count(*) FILTER (WHERE known < m AND order_date >= m - 90) AS orders_90d,
       CAST(coalesce(sum(total) FILTER (WHERE known < m AND order_date >= m - 90), 0) AS DOUBLE) AS spent_90d,
       CAST(m - max(order_date) FILTER (WHERE known < m) AS INT) AS days_since_last,
       count(*) FILTER (WHERE date_trunc('month', order_date) = m) > 0 AS ordered
FROM o, m GROUP BY customer_id, m HAVING count(*) FILTER (WHERE known < m) > 0"""

BREACH_NOTIFICATION_SQL = """
WITH r AS (SELECT DISTINCT a.event_ts, p.column_name AS c FROM access_log a JOIN column_policies p ON p.table_name = a.table_name
             AND p.is_pii AND p.column_name IN ('name', 'email', 'phone') AND list_contains(a.columns_read, p.column_name)
           WHERE a.user_id = 'svc_reporting' AND a.succeeded AND lower(a.action) IN ('read', 'export')
             AND a.event_ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND a.event_ts < TIMESTAMPTZ '2024-06-01 00:00:00+00'),
f AS (SELECT * FROM customer_feed WHERE customer_id <> ''),
v AS (SELECT customer_id, 'name' AS c, min(ingested_at) AS t FROM f WHERE name <> '' GROUP BY 1
      UNION ALL SELECT customer_id, 'email', min(ingested_at) FROM f WHERE email <> '' GROUP BY 1
      UNION ALL SELECT customer_id, 'phone', min(ingested_at) FROM f WHERE phone <> '' GROUP BY 1),
x AS (SELECT v.customer_id, v.c, r.event_ts FROM v ASOF JOIN r ON v.c = r.c AND v.t <= r.event_ts),
e AS (SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
             row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS n FROM f)
SELECT x.customer_id, list_sort(list(DISTINCT x.c)) AS exposed_columns, min(x.event_ts) AS first_exposed_at, any_value(e.email) AS contact_email
FROM x LEFT JOIN e ON e.customer_id = x.customer_id AND e.n = 1 GROUP BY x.customer_id"""
