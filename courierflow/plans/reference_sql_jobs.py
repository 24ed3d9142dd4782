"""Reference SQL (DuckDB dialect) of the queries about the fleet's history, zones to
open, and scheduled loads and deletions. Used by the tests only."""

from __future__ import annotations

from courierflow.plans.reference_sql import END, _px, _q, _utc, states

COURIER_SHIFTS = _q(
    states("st", END) + f""",
seen AS (
  SELECT DISTINCT driver_id, ping_id, {_utc('captured')} AS captured FROM courier_pings
  WHERE driver_id IN (SELECT driver_id FROM couriers)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY driver_id ORDER BY captured, ping_id) AS shift FROM (
    SELECT *, CASE WHEN captured < lag(captured) OVER (PARTITION BY driver_id ORDER BY captured, ping_id) + to_minutes(20) THEN 0 ELSE 1 END AS starts
    FROM seen
  )
),
shifts AS (
  SELECT driver_id, min(captured) AS shift_start, max(captured) AS shift_end, count(*) AS n_pings FROM numbered GROUP BY driver_id, shift
)""",
    """
SELECT s.driver_id, s.shift_start, s.shift_end, epoch(s.shift_end - s.shift_start)::BIGINT AS seconds, s.n_pings,
  count(j.job_id) AS n_delivered
FROM shifts s LEFT JOIN st j ON j.driver_id = s.driver_id AND j.status_id = 4 AND j.end_time BETWEEN s.shift_start AND s.shift_end
GROUP BY ALL""",
)

DAILY_LOADS = _q(
    f""",
received AS (SELECT {_utc('received_at')}::DATE AS load_date, count(*) AS rows_received FROM delivery_requests GROUP BY 1),
loaded AS (SELECT request_id, reject_reason, received_at::DATE AS load_date FROM intake),
loaded_hours AS (
  SELECT DISTINCT area_id, date_trunc('hour', pickup_time) AS start_hour, received_at::DATE AS load_date
  FROM jobs_area WHERE area_id IS NOT NULL
),
sizes AS (
  SELECT d.load_date, h.area_id, date_diff('hour', min(h.start_hour), max(h.start_hour)) + 1 AS n
  FROM received d JOIN loaded_hours h ON h.load_date <= d.load_date GROUP BY ALL
),
totals AS (SELECT load_date, sum(n) AS n FROM sizes GROUP BY 1)""",
    """
SELECT r.load_date, r.rows_received, count(l.request_id) AS requests_added,
  count(l.request_id) FILTER (WHERE l.reject_reason IS NULL) AS jobs_added,
  count(l.request_id) FILTER (WHERE l.reject_reason IS NOT NULL) AS requests_rejected,
  (coalesce(any_value(t.n), 0) - coalesce(lag(any_value(t.n)) OVER (ORDER BY r.load_date), 0))::BIGINT AS area_hours_added
FROM received r LEFT JOIN loaded l USING (load_date) LEFT JOIN totals t USING (load_date)
GROUP BY r.load_date, r.rows_received""",
)

PURGED_ROWS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (WHERE old) AS rows_deleted, count(*) FILTER (WHERE NOT old) AS rows_kept
FROM (SELECT {condition} AS old FROM {table})"""
    for table, condition in [("delivery_requests", f"{_utc('requested_at')} < TIMESTAMP '2025-03-31 00:00:00'")]
    + [
        (t, f"request_id IN (SELECT request_id FROM delivery_requests WHERE {_utc('requested_at')} < TIMESTAMP '2025-03-31 00:00:00')")
        for t in ("courier_claims", "job_events", "route_quotes", "courier_feedback", "restaurant_feedback")
    ]
)

UNCLAIMED_JOBS = _q(
    "",
    f"""
SELECT j.job_id, j.restaurant_id, p.area_id, j.create_time, j.create_time + to_minutes(10) AS alert_time
FROM jobs j LEFT JOIN rest_places p USING (restaurant_id)
WHERE j.create_time + to_minutes(10) <= {END}
  AND j.job_id NOT IN (
    SELECT job_id FROM jobs JOIN claims_r c ON c.request_id = job_id AND c.driver_id IS NOT NULL
      AND c.claimed_at BETWEEN create_time AND create_time + to_minutes(10)
    UNION ALL
    SELECT job_id FROM jobs JOIN events e ON e.request_id = job_id AND (e.is_override OR e.status_id = 5)
      AND e.event_time BETWEEN create_time AND create_time + to_minutes(10)
  )""",
)

ZONES_TO_OPEN = _q(
    """,
cells AS (
  SELECT floor(dropoff_x::DECIMAL(20, 12) * 100)::BIGINT AS x, floor(dropoff_y::DECIMAL(20, 12) * 100)::BIGINT AS y, count(*) AS n
  FROM jobs WHERE dropoff_area_id IS NULL GROUP BY ALL
),
busy AS (SELECT * FROM cells WHERE 1000 * n >= 5 * (SELECT sum(n) FROM cells)),
reach AS (
  SELECT x, y, x AS rx, y AS ry FROM busy
  UNION
  SELECT b.x, b.y, r.rx, r.ry FROM busy b JOIN reach r ON abs(b.x - r.x) + abs(b.y - r.y) = 1
),
patch AS (SELECT x, y, min((rx, ry)) AS first FROM reach GROUP BY x, y)""",
    """
SELECT row_number() OVER (ORDER BY sum(n) DESC, first) AS rank, count(*) AS n_cells, sum(n)::BIGINT AS n_jobs,
  min(x) / 100 AS min_x, min(y) / 100 AS min_y, (max(x) + 1) / 100 AS max_x, (max(y) + 1) / 100 AS max_y
FROM patch JOIN busy USING (x, y) GROUP BY first""",
)

CUSTOMERS = _q(
    f""",
typed AS (
  SELECT request_id, trim(first_name) AS f, trim(last_name) AS l, trim(mobile_number) AS m, trim(street) AS s,
    {_px('map_point_wkt', 1)} AS x, {_px('map_point_wkt', 2)} AS y
  FROM delivery_requests
),
people AS (SELECT f, l, m, s, x, y, min(request_id) AS customer_id, count(DISTINCT request_id) AS n_requests FROM typed GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN x IS NULL OR y IS NULL THEN 'bad_point'
    WHEN length(s) > 200 OR length(f) > 70 OR length(l) > 70 OR length(m) > 45 THEN 'too_long' END AS reject_reason
  FROM people
)""",
    """
SELECT j.customer_id, j.n_requests, CASE WHEN j.reject_reason IS NULL THEN p.area_id END AS area_id, j.reject_reason
FROM judged j JOIN req_places p ON p.request_id = j.customer_id""",
)

RATINGS = _q(
    states("st", END),
    r"""
SELECT role, party_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) FILTER (WHERE rating <= 2) AS n_low,
  count(*) FILTER (WHERE regexp_matches(comment, '[^ \t\n\r\f\v]')) AS n_comments
FROM (
  SELECT 'courier' AS role, driver_id AS party_id, rating, comment
  FROM (SELECT DISTINCT * FROM courier_feedback) f JOIN st ON job_id = request_id
  UNION ALL
  SELECT 'restaurant', restaurant_id, restaurant_rating, restaurant_comment
  FROM (SELECT DISTINCT * FROM restaurant_feedback) f JOIN st ON job_id = request_id
)
WHERE rating BETWEEN 1 AND 5 AND party_id IS NOT NULL GROUP BY role, party_id""",
)

SETTLEMENT = _q(
    states("st", END) + """,
paid AS (
  SELECT date_trunc('week', s.end_time) AS week_start, s.driver_id, s.restaurant_id, p.estimated_worth AS worth,
    CASE WHEN j.prepaid THEN 0 ELSE j.payment_due END AS cash
  FROM st s JOIN jobs j USING (job_id) JOIN pricing p USING (job_id)
  WHERE s.status_id = 4 AND s.driver_id IS NOT NULL AND s.end_time IS NOT NULL
)""",
    """
SELECT week_start, 'courier' AS role, driver_id AS party_id, count(*) AS n_jobs, sum(worth) AS worth, sum(cash) AS cash, sum(worth) - sum(cash) AS balance
FROM paid GROUP BY ALL
UNION ALL
SELECT week_start, 'restaurant', restaurant_id, count(*), sum(worth), sum(cash), sum(cash) - sum(worth) FROM paid GROUP BY ALL""",
)
