"""DuckDB SQL for the exact (non-approximate) shop reports."""

from lakewake.plans.shared_sql import LIVE_ROWS, sum_price_sql

_REVENUE = sum_price_sql("event_type = 'purchase'")
_JOURNEY_EVENTS = f"""(
    FROM {LIVE_ROWS}
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL AND user_session <> '')"""

DAILY_EVENT_SUMMARY = f"""
SELECT event_time::DATE AS date, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'remove_from_cart') AS removals,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_session) FILTER (user_session <> '') AS sessions,
    {_REVENUE} AS revenue
FROM {LIVE_ROWS} GROUP BY ALL
"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH purchases AS (
    SELECT user_id, price, if(category_code <> '', string_split(category_code, '.'), []) AS pieces
    FROM {LIVE_ROWS} WHERE event_type = 'purchase'
)
SELECT depth::INT AS depth,
    if(depth = 0, '', array_to_string(pieces[:depth], '.')) AS category_path,
    count(*) AS purchases, count(DISTINCT user_id) AS buyers, {sum_price_sql()} AS revenue
FROM (SELECT *, unnest(generate_series(0, len(pieces))) AS depth FROM purchases) GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, purchases, revenue
FROM (SELECT category_id, product_id, count(*) AS purchases, {sum_price_sql()} AS revenue
      FROM {LIVE_ROWS}
      WHERE event_type = 'purchase' AND category_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
"""

WEEKLY_COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week
    FROM {LIVE_ROWS} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, week, cohort_users
"""

SESSION_SUMMARY = f"""
SELECT user_session, any_value(user_id ORDER BY event_time, id) AS user_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(DISTINCT product_id) AS products,
    count(*) FILTER (event_type = 'purchase') AS purchases, {_REVENUE} AS revenue
FROM {LIVE_ROWS} WHERE event_time IS NOT NULL AND user_session <> '' GROUP BY user_session
"""

SESSION_FUNNEL = f"""
WITH events AS (
    SELECT *, row_number() OVER (ORDER BY event_time, id) AS turn FROM {_JOURNEY_EVENTS}
), viewed AS (
    FROM events WHERE event_type = 'view'
    QUALIFY turn = min(turn) OVER (PARTITION BY user_session, product_id)
), carted AS (
    SELECT user_session, product_id, min(e.turn) AS turn
    FROM viewed v JOIN events e USING (user_session, product_id)
    WHERE e.event_type = 'cart' AND e.turn > v.turn GROUP BY ALL
), purchased AS (
    SELECT user_session, product_id, min(e.turn) AS turn
    FROM carted c JOIN events e USING (user_session, product_id)
    WHERE e.event_type = 'purchase' AND e.turn > c.turn GROUP BY ALL
)
SELECT brand, count(*) AS viewed, count(c.turn) AS carted, count(p.turn) AS purchased
FROM viewed
LEFT JOIN carted c USING (user_session, product_id)
LEFT JOIN purchased p USING (user_session, product_id)
GROUP BY brand
"""

ABANDONED_CARTS = f"""
SELECT user_session, product_id, id, user_id, price, event_time AS carted_at
FROM {_JOURNEY_EVENTS} WHERE event_type IN ('cart', 'purchase', 'remove_from_cart')
QUALIFY event_type = 'cart' AND row_number() OVER (
    PARTITION BY user_session, product_id ORDER BY event_time DESC, id DESC) = 1
"""

PURCHASE_LAST_VIEW = f"""
WITH events AS {LIVE_ROWS}
SELECT p.id AS purchase_id, p.event_time AS purchased_at, p.price AS paid_price,
    v.id AS view_id, v.event_time AS viewed_at, v.price AS viewed_price
FROM (FROM events WHERE event_type = 'purchase') p
LEFT JOIN (FROM events WHERE event_type = 'view') v
    ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.event_time <= p.event_time
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY v.event_time DESC, v.id DESC) = 1
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT user_session, product_id FROM {LIVE_ROWS}
    WHERE event_type = 'purchase' AND user_session <> '' AND product_id IS NOT NULL
), subsets AS (
    SELECT user_session, [product_id] AS members FROM items
    UNION ALL
    SELECT user_session, list_append(members, product_id)
    FROM subsets JOIN items USING (user_session) WHERE product_id > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS baskets
FROM subsets WHERE len(members) > 1 GROUP BY members
HAVING baskets >= 2 AND baskets * 10000 >= (SELECT count(DISTINCT user_session) FROM items)
"""
