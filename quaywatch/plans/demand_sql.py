"""DuckDB reference queries for the jobs in `demand`."""

DAILY_DEMAND = """
SELECT order_date, part_name, sum(quantity)::BIGINT AS total_quantity
FROM shipments WHERE part_name IS NOT NULL GROUP BY order_date, part_name
"""

_REGULARITY = f"""
SELECT part_name, count(*) AS order_days,
       ((SELECT max(order_date) FROM shipments) - min(order_date) + 1) / order_days
           AS mean_interval_days,
       var_pop(total_quantity) / avg(total_quantity) ** 2 AS squared_variation
FROM ({DAILY_DEMAND}) GROUP BY part_name
"""

DEMAND_PATTERNS = f"""
SELECT *, if(round(squared_variation, 12) < 0.49,
             if(mean_interval_days < 1.32, 'smooth', 'intermittent'),
             if(mean_interval_days < 1.32, 'erratic', 'lumpy')) AS pattern
FROM ({_REGULARITY})
"""

DEMAND_FEATURES = f"""
SELECT part_name, order_date, total_quantity, (isodow(order_date) - 1)::INTEGER AS day_of_week,
       day(order_date)::INTEGER AS day_of_month, lag(total_quantity) OVER series AS lag_1,
       lag(total_quantity, 7) OVER series AS lag_7,
       if(row_number() OVER series > 7,
          sum(total_quantity) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7,
          NULL) AS rolling_mean_7
FROM ({DAILY_DEMAND})
WINDOW series AS (PARTITION BY part_name ORDER BY order_date)
"""

DEMAND_HOLDOUT_SPLIT = f"""
SELECT part_name, order_date, part_index, total_quantity, day_of_week, day_of_month, lag_1, lag_7,
       rolling_mean_7,
       if(order_date > max(order_date) OVER () - 7, 'holdout', 'train') AS split_name
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY part_name) - 1)::INTEGER AS part_index
    FROM ({DEMAND_FEATURES})
)
WHERE rolling_mean_7 IS NOT NULL
"""

_SERIES_CTE = f"""
series AS (
    SELECT part_name, max(order_date) AS last_date,
           list(total_quantity ORDER BY order_date DESC)[1:7] AS newest_first
    FROM ({DAILY_DEMAND}) GROUP BY part_name
)"""

FORECAST_STATE = f"""
WITH {_SERIES_CTE}
SELECT part_name, last_date, array_to_string(list_reverse(newest_first), ',') AS recent_values,
       newest_first[1] AS lag_1, newest_first[-1] AS lag_7, list_avg(newest_first) AS rolling_mean_7
FROM series
"""

FORECAST_RECURSIVE_LINEAR = f"""
WITH RECURSIVE {_SERIES_CTE}, steps AS (
    SELECT part_name, last_date, 0 AS step, newest_first::DOUBLE[] AS recent FROM series
    UNION ALL
    SELECT part_name, last_date, step + 1,
           list_prepend(0.5 * recent[1] + 0.25 * recent[-1] + 0.25 * list_avg(recent), recent)[1:7]
    FROM steps WHERE step < 7
)
SELECT part_name, step, last_date + step AS order_date, recent[1] AS predicted_quantity
FROM steps WHERE step > 0
"""

DEMAND_SMOOTHING = f"""
WITH levels AS (
    SELECT *, list_reduce(so_far, lambda level, demand: 0.3 * demand + 0.7 * level) AS level
    FROM (
        SELECT *, list(total_quantity::DOUBLE) OVER (PARTITION BY part_name ORDER BY order_date)
                      AS so_far
        FROM ({DAILY_DEMAND})
    )
)
SELECT part_name, order_date, total_quantity,
       lag(level) OVER (PARTITION BY part_name ORDER BY order_date) AS predicted_quantity,
       level AS smoothed_level
FROM levels
"""

FORECAST_TOTALS = """
SELECT part_name, sum(predicted_quantity) FILTER (age = 1) AS next_7_day_total,
       sum(predicted_quantity) FILTER (age = 2) AS previous_total
FROM (SELECT *, dense_rank() OVER (ORDER BY issued_date DESC) AS age FROM past_forecasts)
GROUP BY part_name HAVING min(age) = 1
"""

TOP_FORECAST_PARTS = f"""
SELECT row_number() OVER (ORDER BY next_7_day_total DESC, part_name)::INTEGER AS position,
       part_name, next_7_day_total
FROM ({FORECAST_TOTALS}) QUALIFY position <= 10
"""

FORECAST_ACCURACY = f"""
SELECT issued_date, step, count(*) AS forecast_rows, sum(actual)::BIGINT AS actual_quantity,
       avg(abs(predicted_quantity - actual)) AS mae,
       sqrt(avg((predicted_quantity - actual) ** 2)) AS rmse
FROM (
    SELECT *, coalesce(total_quantity, 0) AS actual,
           row_number() OVER (PARTITION BY issued_date, part_name ORDER BY order_date)::INTEGER
               AS step
    FROM past_forecasts LEFT JOIN ({DAILY_DEMAND}) USING (part_name, order_date)
)
GROUP BY issued_date, step
"""
