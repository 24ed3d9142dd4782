"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement reads the source tables registered as views under their own
names and re-derives, with plain joins, window functions and a recursive
job-state fold, what the Spark plans compute. The test suite runs both and
compares them; the statements are not used to compute anything in Spark.
"""

from __future__ import annotations

from courierflow.functions.geometry import ON_EDGE_EPS
from courierflow.functions.wkt import NUMBER, POINT_PATTERN

_PAIR = rf"\s*{NUMBER}\s+{NUMBER}\s*"
_RING = rf"\(\s*{_PAIR}(?:,{_PAIR})*\)"
POLYGON_PATTERN = rf"(?i)^\s*POLYGON\s*\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)\s*$"

END = "TIMESTAMP '2025-04-28 00:00:00'"
DISPATCH = "TIMESTAMP '2025-04-27 21:30:00'"
LOADED_UNTIL = "TIMESTAMP '2025-04-21 00:00:00'"


def _norm(col: str) -> str:
    return f"regexp_replace(lower({col}), '\\s+$', '')"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _px(col: str, group: int) -> str:
    return f"CASE WHEN regexp_matches({col}, '{POINT_PATTERN}') THEN CAST(regexp_extract({col}, '{POINT_PATTERN}', {group}) AS DOUBLE) END"


def _inside_ring(ring: str, p: str) -> str:
    return (
        f"len(list_filter({ring}, lambda e: (e.y1 > {p}.y) != (e.y2 > {p}.y) AND "
        f"{p}.x < (e.x2 - e.x1) * ({p}.y - e.y1) / (e.y2 - e.y1) + e.x1)) % 2 = 1"
    )


def _contains(a: str, p: str) -> str:
    on_edge = (
        f"coalesce(list_bool_or(list_transform(flatten({a}.edges), lambda e: "
        f"abs((e.x2 - e.x1) * ({p}.y - e.y1) - (e.y2 - e.y1) * ({p}.x - e.x1)) <= {ON_EDGE_EPS} AND "
        f"{p}.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND "
        f"{p}.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))), false)"
    )
    hole = f"coalesce(list_bool_or(list_transform({a}.edges[2:], lambda r: {_inside_ring('r', p)})), false)"
    return (
        f"{p}.x BETWEEN {a}.min_x AND {a}.max_x AND {p}.y BETWEEN {a}.min_y AND {a}.max_y "
        f"AND NOT {on_edge} AND {_inside_ring(a + '.edges[1]', p)} AND NOT {hole}"
    )


def _placed(name: str, points: str, key: str) -> str:
    """CTEs ``{name}_hits`` (every containing area) and ``{name}`` (lowest
    area and number of matches per point) over a CTE of key, x, y."""
    return f"""
{name}_hits AS (
  SELECT p.{key}, a.area_id FROM {points} p JOIN areas_ok a ON {_contains('a', 'p')}
),
{name} AS (
  SELECT p.*, h.area_id, coalesce(h.n, 0)::INT AS n_matches
  FROM {points} p LEFT JOIN (SELECT {key}, min(area_id) AS area_id, count(*) AS n FROM {name}_hits GROUP BY 1) h USING ({key})
)"""


BASE = f"""
areas_p AS (
  SELECT area_id, trim(name) AS name,
    CASE WHEN regexp_matches(polygon_wkt, '{POLYGON_PATTERN}') THEN
      list_transform(regexp_extract_all(polygon_wkt, '\\(([^()]*)\\)', 1),
        lambda r: list_transform(regexp_split_to_array(trim(r), '\\s*,\\s*'),
          lambda q: {{'x': CAST(regexp_split_to_array(trim(q), '\\s+')[1] AS DOUBLE),
                     'y': CAST(regexp_split_to_array(trim(q), '\\s+')[2] AS DOUBLE)}}))
    END AS rings
  FROM delivery_areas
),
areas_v AS (
  SELECT *, coalesce(rings IS NOT NULL AND len(rings) >= 1 AND list_bool_and(list_transform(rings,
    lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y)), false) AS valid
  FROM areas_p
),
areas_s AS (
  SELECT a.area_id, a.name, a.rings,
    CASE WHEN NOT a.valid THEN 'bad_polygon'
         WHEN EXISTS (SELECT 1 FROM areas_v b WHERE b.valid AND lower(b.name) = lower(a.name) AND b.area_id < a.area_id)
           THEN 'repeated_name'
         ELSE 'accepted' END AS status
  FROM areas_v a
),
areas_ok AS (
  SELECT area_id, name, rings,
    list_min(list_transform(rings[1], lambda q: q.x)) AS min_x,
    list_min(list_transform(rings[1], lambda q: q.y)) AS min_y,
    list_max(list_transform(rings[1], lambda q: q.x)) AS max_x,
    list_max(list_transform(rings[1], lambda q: q.y)) AS max_y,
    list_transform(rings, lambda r: list_transform(range(1, len(r)),
      lambda i: {{'x1': r[i].x, 'y1': r[i].y, 'x2': r[i + 1].x, 'y2': r[i + 1].y}})) AS edges
  FROM areas_s WHERE status = 'accepted'
),
rest AS (SELECT DISTINCT restaurant_id, account_email, name, street, map_point_wkt, mobile_number, active FROM restaurants),
rest_xy AS (SELECT *, {_px('map_point_wkt', 1)} AS x, {_px('map_point_wkt', 2)} AS y FROM rest),
{_placed('rest_places', 'rest_xy', 'restaurant_id')},
req AS (
  SELECT DISTINCT request_id, account_email, {_utc('requested_at')} AS requested_at, {_utc('received_at')} AS received_at,
    street, map_point_wkt, first_name, last_name, mobile_number, tip_text, payment_due, prepaid, pickup_in_min, package_size
  FROM delivery_requests
),
req_xy AS (SELECT *, {_px('map_point_wkt', 1)} AS x, {_px('map_point_wkt', 2)} AS y FROM req),
{_placed('req_places', 'req_xy', 'request_id')},
owners AS (
  SELECT {_norm('account_email')} AS email, count(DISTINCT restaurant_id) AS n, min(restaurant_id) AS rid FROM rest GROUP BY 1
),
intake AS (
  SELECT r.*, o.n AS n_owners, o.rid,
    CASE WHEN o.n IS NULL THEN 'unknown_account' WHEN o.n > 1 THEN 'ambiguous_account'
         WHEN r.x IS NULL OR r.y IS NULL THEN 'bad_point' WHEN r.pickup_in_min < 0 THEN 'negative_lead'
         WHEN r.payment_due IS NULL THEN 'missing_payment' END AS reject_reason
  FROM req_places r LEFT JOIN owners o ON o.email = {_norm('r.account_email')}
),
jobs AS (
  SELECT request_id AS job_id, rid AS restaurant_id, requested_at AS create_time,
    requested_at + to_minutes(pickup_in_min) AS pickup_time, area_id AS dropoff_area_id, received_at,
    street, x AS dropoff_x, y AS dropoff_y, first_name, last_name, mobile_number, tip_text, payment_due, prepaid,
    package_size
  FROM intake WHERE reject_reason IS NULL
),
jobs_area AS (SELECT j.*, rp.area_id FROM jobs j LEFT JOIN rest_places rp USING (restaurant_id)),
counts AS (
  SELECT area_id, date_trunc('hour', pickup_time) AS start_hour, count(*) AS c
  FROM jobs_area WHERE area_id IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT area_id, unnest(generate_series(min(start_hour), max(start_hour), INTERVAL 1 HOUR)) AS start_hour
  FROM counts GROUP BY area_id
),
series AS (
  SELECT h.area_id, h.start_hour, coalesce(c.c, 0)::BIGINT AS count_of_jobs
  FROM hours h LEFT JOIN counts c USING (area_id, start_hour)
),
drv AS (SELECT DISTINCT driver_id, account_email, first_name, last_name, active FROM couriers),
drv_owners AS (
  SELECT {_norm('account_email')} AS email, count(DISTINCT driver_id) AS n, min(driver_id) AS did FROM drv GROUP BY 1
),
claims_r AS (
  SELECT c.claim_id, c.request_id, {_utc('c.claimed_at')} AS claimed_at, CASE WHEN o.n = 1 THEN o.did END AS driver_id
  FROM (SELECT DISTINCT * FROM courier_claims) c LEFT JOIN drv_owners o ON o.email = {_norm('c.account_email')}
),
events AS (
  SELECT DISTINCT event_id, request_id, driver_id, status_id, {_utc('event_time')} AS event_time, is_override FROM job_events
),
forecast_log AS (
  SELECT forecast_id, area_id, {_utc('start_hour')} AS start_hour, predicted_value, {_utc('written_at')} AS written_at,
    row_number() OVER (PARTITION BY area_id, start_hour ORDER BY written_at, forecast_id) = 1 AS accepted
  FROM area_forecasts
),
stored AS (SELECT area_id, start_hour, predicted_value FROM forecast_log WHERE accepted),
pricing AS (
  SELECT j.job_id, q.duration_s AS seconds,
    CASE WHEN q.duration_s IS NOT NULL AND (1000 * q.duration_s + 1800) // 3600 <= 99999
      THEN CAST((1000 * q.duration_s + 1800) // 3600 AS DECIMAL(18,0)) * 0.01 ELSE 0.00 END::DECIMAL(5,2) AS estimated_worth,
    q.duration_s IS NOT NULL AND (1000 * q.duration_s + 1800) // 3600 <= 99999 AS priced
  FROM jobs j LEFT JOIN (
    SELECT request_id, duration_s FROM route_quotes
    WHERE lower(trim(outcome)) = 'ok' AND duration_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY quoted_at DESC, quote_id DESC) = 1
  ) q ON q.request_id = j.job_id
)"""


def states(name: str, as_of: str) -> str:
    """CTEs folding claims and events into job states at ``as_of``; the
    result CTE is ``name``."""
    return f""",
{name}_jobs AS (SELECT * FROM jobs WHERE create_time <= {as_of}),
{name}_first AS (
  SELECT c.* FROM claims_r c JOIN {name}_jobs j ON j.job_id = c.request_id
  WHERE c.driver_id IS NOT NULL AND c.claimed_at >= j.create_time AND c.claimed_at <= {as_of}
  QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY c.claimed_at, c.claim_id) = 1
),
{name}_steps AS (
  SELECT job_id, t, n, code, driver_id FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY t, kind, id) AS n FROM (
      SELECT request_id AS job_id, claimed_at AS t, 0 AS kind, claim_id AS id, 0 AS code, driver_id FROM {name}_first
      UNION ALL
      SELECT request_id, event_time, 1, event_id, CASE WHEN is_override THEN 9 WHEN status_id IN (3, 4, 5) THEN status_id ELSE 1 END, driver_id
      FROM events WHERE event_time <= {as_of} AND request_id IN (SELECT job_id FROM {name}_jobs)
    )
  )
),
{name}_fold AS (
  SELECT job_id, 0 AS n, 1 AS status_id, NULL::BIGINT AS driver_id, NULL::TIMESTAMP AS start_time,
    NULL::TIMESTAMP AS payload_collected_time, NULL::TIMESTAMP AS end_time, NULL::TIMESTAMP AS closed_time
  FROM {name}_jobs
  UNION ALL
  SELECT f.job_id, s.n,
    CASE WHEN (s.code = 0 AND f.status_id = 1) OR s.code = 9 THEN 2 WHEN s.code = 3 AND f.status_id = 2 THEN 3
         WHEN s.code = 4 AND f.status_id = 3 THEN 4 WHEN s.code = 5 AND f.status_id IN (1, 2, 3) THEN 5
         ELSE f.status_id END,
    CASE WHEN s.code = 0 AND f.status_id = 1 THEN s.driver_id WHEN s.code = 9 THEN coalesce(s.driver_id, f.driver_id)
         ELSE f.driver_id END,
    CASE WHEN (s.code = 0 AND f.status_id = 1) OR s.code = 9 THEN s.t ELSE f.start_time END,
    CASE WHEN s.code = 3 AND f.status_id = 2 THEN s.t ELSE f.payload_collected_time END,
    CASE WHEN s.code = 4 AND f.status_id = 3 THEN s.t ELSE f.end_time END,
    CASE WHEN s.code = 5 AND f.status_id IN (1, 2, 3) THEN s.t WHEN s.code <> 9 THEN f.closed_time END
  FROM {name}_fold f JOIN {name}_steps s ON s.job_id = f.job_id AND s.n = f.n + 1
),
{name} AS (
  SELECT j.job_id, j.restaurant_id, f.driver_id, f.status_id, j.create_time, j.pickup_time, f.start_time,
    f.payload_collected_time, f.end_time, f.closed_time
  FROM {name}_jobs j JOIN (SELECT * FROM {name}_fold QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY n DESC) = 1) f
  USING (job_id)
)"""


def positions(name: str, as_of: str) -> str:
    return f""",
{name} AS (
  SELECT driver_id, coordinates.x AS x, coordinates.y AS y, {_utc('captured')} AS captured
  FROM (SELECT DISTINCT * FROM courier_pings)
  WHERE coordinates IS NOT NULL AND {_utc('captured')} <= {as_of} AND driver_id IN (SELECT driver_id FROM couriers)
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY captured DESC, ping_id DESC) = 1
)"""


def _q(extra: str, select: str) -> str:
    return f"WITH RECURSIVE {BASE}{extra}\n{select}"


def _minutes(ts: str, m: int) -> str:
    return f"({ts} + to_minutes({m}))"


# --- zones and placement -----------------------------------------------------------

AREA_STATUS = _q("", "SELECT area_id, name, status FROM areas_s")
_WKT_SELECT = """
SELECT area_id, name, 'POLYGON(' || array_to_string(list_transform(rings, lambda r: '(' ||
  array_to_string(list_transform(r, lambda q: printf('%.6f', q.x) || ' ' || printf('%.6f', q.y)), ', ') || ')'), ', ')
  || ')' AS area_wkt
FROM areas_ok"""
_CENTROID_CTES = """,
edges0 AS (
  SELECT area_id, ring_no, rings[1][1].x AS ox, rings[1][1].y AS oy, unnest(range(1, len(r))) AS i, r
  FROM (SELECT area_id, rings, unnest(rings) AS r, unnest(range(1, len(rings) + 1)) AS ring_no FROM areas_ok)
),
edges AS (
  SELECT area_id, ring_no, ox, oy, r[i].x - ox AS x1, r[i].y - oy AS y1, r[i + 1].x - ox AS x2, r[i + 1].y - oy AS y2
  FROM edges0
),
ring_m AS (
  SELECT area_id, ring_no, any_value(ox) AS ox, any_value(oy) AS oy, sum(x1 * y2 - x2 * y1) / 2 AS a,
    sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS sx, sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS sy
  FROM edges GROUP BY 1, 2
),
centroids AS (
  SELECT area_id,
    any_value(ox) + sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * sign(a) * sx)
      / sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(a)) AS centroid_x,
    any_value(oy) + sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * sign(a) * sy)
      / sum(CASE WHEN ring_no = 1 THEN 1 ELSE -1 END * abs(a)) AS centroid_y
  FROM ring_m GROUP BY area_id
)"""
AREA_POLYGON_TEXT = _q("", _WKT_SELECT)
AREA_CENTROIDS = _q(_CENTROID_CTES, "SELECT * FROM centroids")
RESTAURANT_AREAS = _q("", "SELECT restaurant_id, x, y, area_id, n_matches FROM rest_places")
DROPOFF_AREAS = _q("", "SELECT request_id, x, y, area_id, n_matches FROM req_places")
REQUEST_INTAKE = _q("", """
SELECT request_id,
  CASE WHEN reject_reason IS NULL THEN request_id END AS job_id,
  CASE WHEN reject_reason IS NULL THEN rid END AS restaurant_id,
  CASE WHEN reject_reason IS NULL THEN requested_at END AS create_time,
  CASE WHEN reject_reason IS NULL THEN requested_at + to_minutes(pickup_in_min) END AS pickup_time,
  CASE WHEN reject_reason IS NULL THEN area_id END AS dropoff_area_id,
  CASE WHEN reject_reason IS NULL THEN 1 END AS status_id,
  reject_reason
FROM intake""")
RESTAURANT_ONBOARDING = _q(
    """,
onb AS (
  SELECT p.*, CASE WHEN x IS NULL OR y IS NULL THEN 'bad_point'
    WHEN restaurant_id > min(restaurant_id) OVER (PARTITION BY x, y) THEN 'address_taken' ELSE 'accepted' END AS status
  FROM rest_places p
)""",
    f"""
SELECT restaurant_id, {_norm('account_email')} AS email, status,
  CASE WHEN status = 'accepted' THEN restaurant_id END AS address_id,
  CASE WHEN status = 'accepted' THEN area_id END AS area_id
FROM onb""",
)
RESTAURANT_LOCATIONS = _q(
    """,
onb AS (
  SELECT p.*, CASE WHEN x IS NULL OR y IS NULL THEN 'bad_point'
    WHEN restaurant_id > min(restaurant_id) OVER (PARTITION BY x, y) THEN 'address_taken' ELSE 'accepted' END AS status
  FROM rest_places p
)""",
    """
SELECT restaurant_id, name, street, x, y, 'POINT(' || printf('%.6f', x) || ' ' || printf('%.6f', y) || ')' AS point_wkt
FROM onb WHERE status = 'accepted'""",
)
ENTITY_LOCATIONS = _q("", f"""
SELECT 'restaurant' AS entity, restaurant_id AS id, x, y FROM rest_xy WHERE x IS NOT NULL
UNION ALL
SELECT 'courier', driver_id, x, y FROM (
  SELECT DISTINCT driver_id, {_px('home_point_wkt', 1)} AS x, {_px('home_point_wkt', 2)} AS y FROM couriers
) WHERE x IS NOT NULL
UNION ALL
SELECT 'job', request_id, x, y FROM req_xy WHERE x IS NOT NULL""")
COURIER_ONBOARDING = _q("", f"""
SELECT driver_id, min(driver_id) OVER (PARTITION BY {_norm('account_email')}) AS user_id,
  {_norm('account_email')} AS email, first_name, last_name, active
FROM drv""")
ACCOUNT_RESOLUTION = _q("", f"""
SELECT 'restaurant' AS role, e.email, coalesce(o.n, 0)::BIGINT AS n_matches, CASE WHEN o.n = 1 THEN o.rid END AS resolved_id
FROM (SELECT DISTINCT {_norm('account_email')} AS email FROM delivery_requests) e LEFT JOIN owners o USING (email)
UNION ALL
SELECT 'driver', e.email, coalesce(o.n, 0)::BIGINT, CASE WHEN o.n = 1 THEN o.did END
FROM (SELECT DISTINCT {_norm('account_email')} AS email FROM courier_claims) e LEFT JOIN drv_owners o USING (email)""")
RECORDS_BY_ID = _q("", """
SELECT request_id, account_email, requested_at, street FROM req
WHERE request_id IN (SELECT request_id FROM courier_claims)""")

# --- job states -------------------------------------------------------------------

CLAIM_DECISIONS = _q(
    f""",
elig AS (
  SELECT c.* FROM claims_r c JOIN jobs j ON j.job_id = c.request_id
  WHERE c.driver_id IS NOT NULL AND c.claimed_at >= j.create_time AND c.claimed_at <= {END}
),
winner AS (SELECT request_id, driver_id FROM elig QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY claimed_at, claim_id) = 1)""",
    """
SELECT c.claim_id, c.request_id, c.driver_id,
  coalesce(c.claim_id IN (SELECT claim_id FROM elig) AND c.driver_id = w.driver_id, false) AS accepted
FROM claims_r c LEFT JOIN winner w USING (request_id)""",
)
JOB_STATES = _q(states("st", END), "SELECT * FROM st")
LAST_POSITIONS = _q(positions("pos", END), "SELECT * FROM pos")
JOB_WORTH = _q("", "SELECT * FROM pricing")

# --- dispatch ----------------------------------------------------------------------


def _per_area(counts: str, column: str) -> str:
    return f"""
SELECT a.area_id, coalesce(c.n, 0)::BIGINT AS {column}
FROM areas_ok a LEFT JOIN ({counts}) c USING (area_id)"""


PENDING_PER_AREA = _q(
    states("st", DISPATCH),
    _per_area(
        "SELECT rp.area_id, count(*) AS n FROM st JOIN rest_places rp USING (restaurant_id) WHERE st.status_id = 1 GROUP BY 1",
        "jobs_pending",
    ),
)
COURIERS_PER_AREA = _q(
    positions("pos", DISPATCH) + "," + _placed("pos_places", f"(SELECT * FROM pos WHERE captured > {_minutes(DISPATCH, -20)})", "driver_id"),
    _per_area("SELECT area_id, count(*) AS n FROM pos_places_hits GROUP BY 1", "drivers_in_area"),
)
INBOUND_PER_AREA = _q(
    states("st", DISPATCH),
    _per_area(
        f"""SELECT j.dropoff_area_id AS area_id, count(*) AS n FROM st JOIN jobs j USING (job_id)
        WHERE st.status_id IN (2, 3) AND st.payload_collected_time > {_minutes(DISPATCH, -20)} GROUP BY 1""",
        "drivers_soon_to_be_in_area",
    ),
)


def _coverage(as_of: str) -> tuple[str, str]:
    hour = f"CASE WHEN minute({as_of}) <= 3 THEN date_trunc('hour', {as_of}) - INTERVAL 1 HOUR ELSE date_trunc('hour', {as_of}) END"
    extra = (
        states("st", as_of)
        + positions("pos", as_of)
        + ","
        + _placed("pos_places", f"(SELECT * FROM pos WHERE captured > {_minutes(as_of, -20)})", "driver_id")
        + f""",
cur AS (SELECT area_id, predicted_value FROM stored WHERE start_hour = {hour}),
pend AS (SELECT rp.area_id, count(*) AS n FROM st JOIN rest_places rp USING (restaurant_id) WHERE st.status_id = 1 GROUP BY 1),
drivers AS (SELECT area_id, count(*) AS n FROM pos_places_hits GROUP BY 1),
inbound AS (SELECT j.dropoff_area_id AS area_id, count(*) AS n FROM st JOIN jobs j USING (job_id)
  WHERE st.status_id IN (2, 3) AND st.payload_collected_time > {_minutes(as_of, -20)} GROUP BY 1),
need AS (
  SELECT c.area_id, round(c.predicted_value / 3, 0)::BIGINT AS rate_of_jobs, coalesce(p.n, 0)::BIGINT AS jobs_pending,
    coalesce(d.n, 0)::BIGINT AS drivers_in_area, coalesce(i.n, 0)::BIGINT AS drivers_soon_to_be_in_area
  FROM cur c LEFT JOIN pend p USING (area_id) LEFT JOIN drivers d USING (area_id) LEFT JOIN inbound i USING (area_id)
),
need2 AS (
  SELECT *, round(CAST(rate_of_jobs AS DECIMAL(20,4)) + jobs_pending - 0.8 * drivers_in_area
    - 0.8 * drivers_soon_to_be_in_area, 0)::BIGINT AS amount_of_drivers_needed
  FROM need
)"""
    )
    return extra, "need2"


_COV_EXTRA, _ = _coverage(DISPATCH)
COVERAGE_MAP = _q(
    _COV_EXTRA + _CENTROID_CTES + f""",
wkt AS ({_WKT_SELECT})""",
    """
SELECT n.area_id, rate_of_jobs, jobs_pending, drivers_in_area, drivers_soon_to_be_in_area, amount_of_drivers_needed,
  sum(amount_of_drivers_needed) OVER (ORDER BY n.area_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
  amount_of_drivers_needed / nullif(sum(amount_of_drivers_needed) OVER (), 0) AS coverage,
  c.centroid_x, c.centroid_y, w.area_wkt
FROM need2 n LEFT JOIN centroids c USING (area_id) LEFT JOIN wkt w USING (area_id)""",
)
BUSY_COURIERS = _q(
    states("st", DISPATCH),
    f"SELECT DISTINCT driver_id FROM st WHERE status_id IN (2, 3) AND start_time > {_minutes(DISPATCH, -60)} AND driver_id IS NOT NULL",
)
IDLE_COURIERS = _q(
    states("st", DISPATCH) + positions("pos", DISPATCH),
    f"""
SELECT driver_id, captured FROM pos WHERE captured > {_minutes(DISPATCH, -20)}
AND driver_id NOT IN (SELECT driver_id FROM st WHERE status_id IN (2, 3) AND start_time > {_minutes(DISPATCH, -60)}
                      AND driver_id IS NOT NULL)""",
)


def _nearest(as_of: str, k: int, max_age: int, positions_filter: str = "") -> str:
    return f""",
open_jobs AS (
  SELECT st.job_id, st.restaurant_id, rp.x AS rx, rp.y AS ry FROM st JOIN rest_places rp USING (restaurant_id)
  WHERE st.status_id = 1 AND st.create_time > {_minutes(as_of, -max_age)} AND rp.x IS NOT NULL
),
ranked AS (
  SELECT p.driver_id, o.job_id, o.restaurant_id, sqrt((o.rx - p.x) * (o.rx - p.x) + (o.ry - p.y) * (o.ry - p.y)) AS distance
  FROM pos p, open_jobs o {positions_filter}
  QUALIFY row_number() OVER (PARTITION BY p.driver_id ORDER BY distance, o.job_id) <= {k}
),
nearest AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY distance, job_id)::INT AS rank FROM ranked)"""


NEAREST_OPEN_JOBS = _q(
    states("st", DISPATCH) + positions("pos", DISPATCH) + _nearest(DISPATCH, 5, 10),
    "SELECT driver_id, rank, job_id, restaurant_id, distance FROM nearest",
)
DISPATCH_BOARD = _q(
    states("st", DISPATCH)
    + positions("pos", DISPATCH)
    + _nearest(
        DISPATCH,
        3,
        30,
        f"""WHERE p.captured > {_minutes(DISPATCH, -20)} AND p.driver_id NOT IN (
        SELECT driver_id FROM st WHERE status_id IN (2, 3) AND start_time > {_minutes(DISPATCH, -60)} AND driver_id IS NOT NULL)""",
    ),
    "SELECT n.driver_id, n.rank, n.job_id, n.distance, j.dropoff_area_id FROM nearest n JOIN jobs j USING (job_id)",
)
ACTIVE_JOBS_PER_COURIER = _q(
    states("st", END),
    """
SELECT d.driver_id, coalesce(c.n, 0)::BIGINT AS active_jobs FROM (SELECT DISTINCT driver_id FROM couriers) d
LEFT JOIN (SELECT driver_id, count(*) AS n FROM st WHERE status_id IN (2, 3) GROUP BY 1) c USING (driver_id)""",
)
PENDING_DUE = _q(
    states("st", DISPATCH),
    f"SELECT count(*)::BIGINT AS n_jobs FROM st WHERE status_id = 1 AND pickup_time BETWEEN {_minutes(DISPATCH, -10)} AND {_minutes(DISPATCH, 30)}",
)
STALLED_JOBS = _q(
    states("st", END),
    f"""
SELECT job_id, status_id, since, (epoch({END}) - epoch(since) - lim)::BIGINT AS overdue_seconds FROM (
  SELECT job_id, status_id,
    CASE status_id WHEN 1 THEN create_time WHEN 2 THEN start_time WHEN 3 THEN payload_collected_time END AS since,
    CASE status_id WHEN 1 THEN 90 WHEN 2 THEN 600 WHEN 3 THEN 600 END AS lim
  FROM st)
WHERE since IS NOT NULL AND epoch({END}) - epoch(since) > lim""",
)

# --- demand ------------------------------------------------------------------------

HOURLY_DEMAND_SERIES = _q("", "SELECT * FROM series")
LAST_DEMAND_HOUR = _q("", """
SELECT area_id, start_hour AS last_hour, count_of_jobs FROM series
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY start_hour DESC) = 1""")
DAILY_DEMAND = _q("", """
SELECT area_id, date_trunc('day', start_hour) AS period_start, min(start_hour) AS first_hour,
  sum(count_of_jobs)::BIGINT AS count_of_jobs
FROM series GROUP BY 1, 2""")
SERIES_UNION = _q("", """
SELECT * FROM series WHERE start_hour < TIMESTAMP '2025-04-14 00:00:00'
UNION
SELECT * FROM series WHERE start_hour >= TIMESTAMP '2025-04-07 00:00:00'""")
TRAINING_SLICE = _q("", """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY start_hour)::INT AS row_number FROM series)
WHERE row_number <= 1000""")
RUNNING_SHARE = _q("", """
SELECT area_id, jobs,
  sum(jobs) OVER (ORDER BY area_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
  jobs / nullif(sum(jobs) OVER (), 0) AS share
FROM (SELECT area_id, sum(count_of_jobs)::BIGINT AS jobs FROM series GROUP BY 1)""")
AREA_JOB_RATE = _q("", f"""
SELECT area_id, start_hour, count_of_jobs / (60.0 / 20) AS rate FROM series
WHERE start_hour = date_trunc('hour', {DISPATCH})""")
LATE_REQUESTS = _q("", """
SELECT area_id, CAST(pickup_time AS DATE) AS day, count(*)::BIGINT AS n_late,
  max(epoch(received_at) - epoch(date_trunc('hour', pickup_time) + INTERVAL 1 HOUR))::BIGINT AS max_lateness_s
FROM jobs_area
WHERE area_id IS NOT NULL AND received_at >= date_trunc('hour', pickup_time) + INTERVAL 1 HOUR + INTERVAL 60 MINUTE
GROUP BY 1, 2""")
RESTAURANT_RANKING = _q("", """
SELECT area_id, week_start, rank::INT AS rank, restaurant_id, n_jobs, n_jobs / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id, week_start ORDER BY n_jobs DESC, restaurant_id) AS rank,
    sum(n_jobs) OVER (PARTITION BY area_id, week_start) AS total
  FROM (SELECT area_id, date_trunc('week', pickup_time) AS week_start, restaurant_id, count(*) AS n_jobs
        FROM jobs_area WHERE area_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")

# --- stored forecasts --------------------------------------------------------------

PREDICTION_APPEND = _q("", "SELECT forecast_id, area_id, start_hour, predicted_value, accepted FROM forecast_log")
CURRENT_FORECASTS = _q("", """
SELECT area_id, start_hour, predicted_value FROM stored WHERE start_hour = TIMESTAMP '2025-04-27 20:00:00'""")
LATEST_FORECAST = _q("", """
SELECT area_id, start_hour, predicted_value FROM stored
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY start_hour DESC) = 1""")
AREA_OPACITY = _q("", """
SELECT l.area_id, l.start_hour, l.predicted_value / t.total AS opacity
FROM (SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY start_hour DESC) = 1) l,
  (SELECT CASE WHEN coalesce(sum(predicted_value), 0) = 0 THEN 1 ELSE sum(predicted_value) END::DOUBLE AS total
   FROM stored WHERE start_hour > TIMESTAMP '2025-04-27 12:00:00') t
WHERE l.start_hour > TIMESTAMP '2025-04-27 12:00:00' AND l.area_id IN (SELECT area_id FROM areas_ok)""")
ACTUALS_VS_FORECASTS = _q("", """
SELECT s.area_id, s.start_hour AS hour, s.predicted_value AS prediction, d.count_of_jobs AS actual
FROM stored s LEFT JOIN series d USING (area_id, start_hour)
WHERE s.start_hour BETWEEN TIMESTAMP '2025-04-20 00:00:00' AND TIMESTAMP '2025-04-27 23:00:00'""")
UNFORECAST_HOURS = _q("", f"""
SELECT s.* FROM series s WHERE s.start_hour < date_trunc('hour', {END})
AND NOT EXISTS (SELECT 1 FROM stored f WHERE f.area_id = s.area_id AND f.start_hour = s.start_hour + INTERVAL 1 HOUR)""")
FORECAST_COUNTS = _q("", "SELECT area_id, count(*)::BIGINT AS n_forecasts FROM stored GROUP BY 1")
PERSISTENCE_FORECAST = _q("", """
SELECT area_id, start_hour + INTERVAL 1 HOUR AS start_hour, CAST(count_of_jobs AS DECIMAL(18,6)) AS predicted_value FROM series""")
_SCORED = """,
scored AS (
  SELECT s.area_id, s.start_hour, s.count_of_jobs AS actual, f.predicted_value::DOUBLE AS model, b.count_of_jobs::DOUBLE AS baseline
  FROM series s JOIN stored f USING (area_id, start_hour)
  JOIN series b ON b.area_id = s.area_id AND b.start_hour + INTERVAL 1 HOUR = s.start_hour
)"""
ROLLING_AAE = _q(_SCORED, """
SELECT area_id, start_hour, actual,
  avg(abs(actual - model)) OVER w AS aae_model, avg(abs(actual - baseline)) OVER w AS aae_baseline
FROM scored WINDOW w AS (PARTITION BY area_id ORDER BY start_hour ROWS BETWEEN 999 PRECEDING AND CURRENT ROW)""")
ROLLING_ALT_MAPE = _q(_SCORED, """
SELECT area_id, start_hour,
  100 * sum(abs(actual - model)) OVER w / nullif(sum(abs(actual)) OVER w, 0) AS alt_mape_model,
  100 * sum(abs(actual - baseline)) OVER w / nullif(sum(abs(actual)) OVER w, 0) AS alt_mape_baseline
FROM scored WINDOW w AS (PARTITION BY area_id ORDER BY start_hour ROWS BETWEEN 999 PRECEDING AND CURRENT ROW)""")
FORECAST_SCORECARD = _q(_SCORED, """
SELECT area_id, count(*)::BIGINT AS n_scored, avg(abs(actual - model)) AS aae_model, avg(abs(actual - baseline)) AS aae_baseline,
  100 * sum(abs(actual - model)) / nullif(sum(abs(actual)), 0) AS alt_mape_model,
  100 * sum(abs(actual - baseline)) / nullif(sum(abs(actual)), 0) AS alt_mape_baseline,
  avg(abs(actual - model)) < avg(abs(actual - baseline)) AS beats_baseline
FROM scored GROUP BY 1""")
MODEL_SELECTION = _q(
    """,
sl AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY start_hour) AS rn FROM series QUALIFY rn <= 1000),
bt AS (
  SELECT area_id, rn, lead(count_of_jobs) OVER w::DOUBLE AS actual, count_of_jobs::DOUBLE AS persistence,
    lag(count_of_jobs, 23) OVER w::DOUBLE AS seasonal_24, lag(count_of_jobs, 167) OVER w::DOUBLE AS seasonal_168,
    avg(count_of_jobs) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS mean_24
  FROM sl WINDOW w AS (PARTITION BY area_id ORDER BY rn)
),
errs AS (
  SELECT area_id, count(*)::BIGINT AS n_targets, avg(abs(actual - persistence)) AS e0, avg(abs(actual - seasonal_24)) AS e1,
    avg(abs(actual - seasonal_168)) AS e2, avg(abs(actual - mean_24)) AS e3
  FROM bt WHERE rn >= 168 AND actual IS NOT NULL GROUP BY 1
)""",
    """
SELECT area_id, c.candidate, c.error, n_targets FROM (
  SELECT area_id, n_targets, unnest([{'o': 0, 'candidate': 'persistence', 'error': e0}, {'o': 1, 'candidate': 'seasonal_24', 'error': e1},
    {'o': 2, 'candidate': 'seasonal_168', 'error': e2}, {'o': 3, 'candidate': 'mean_24', 'error': e3}]) AS c FROM errs)
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY c.error, c.o) = 1""",
)
TRAINABLE_AREAS = _q("", """
SELECT area_id, count(*)::BIGINT AS n_hours FROM series
WHERE area_id NOT IN (SELECT area_id FROM model_runs WHERE NOT in_progress AND area_id IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 1000""")
TRAINING_STATUS = _q("", f"""
SELECT area_id, run_id AS last_run_id,
  in_progress AND {_utc('row_created')} > {END} - INTERVAL 4 HOUR AS running,
  in_progress AND NOT ({_utc('row_created')} > {END} - INTERVAL 4 HOUR) AS expired
FROM (SELECT DISTINCT * FROM model_runs) WHERE {_utc('row_created')} <= {END}
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY run_id DESC) = 1""")

# --- boards and reports ------------------------------------------------------------

ACTIVE_JOB_BOARD = _q(
    states("st", END),
    """
SELECT st.job_id, st.driver_id, st.status_id, js.description AS status_text, st.pickup_time, st.start_time,
  st.payload_collected_time, rp.name AS restaurant_name, rp.mobile_number AS restaurant_mobile,
  rp.street AS restaurant_street, rp.x AS restaurant_x, rp.y AS restaurant_y, j.first_name AS customer_first_name,
  j.last_name AS customer_last_name, j.mobile_number AS customer_mobile, j.street AS dropoff_street, j.dropoff_x,
  j.dropoff_y, j.tip_text, p.estimated_worth
FROM st JOIN jobs j USING (job_id) LEFT JOIN rest_places rp ON rp.restaurant_id = st.restaurant_id
LEFT JOIN job_statuses js ON js.status_id = st.status_id LEFT JOIN pricing p ON p.job_id = st.job_id
WHERE st.status_id IN (2, 3)""",
)
OPEN_JOB_OFFERS = _q(
    states("st", END),
    """
SELECT st.job_id, rp.name AS restaurant_name, rp.street AS restaurant_street, rp.x AS restaurant_x, rp.y AS restaurant_y,
  j.street AS dropoff_street, j.dropoff_x, j.dropoff_y, st.pickup_time, j.package_size, p.estimated_worth
FROM st JOIN jobs j USING (job_id) JOIN rest_places rp ON rp.restaurant_id = st.restaurant_id
LEFT JOIN pricing p ON p.job_id = st.job_id
WHERE st.status_id = 1 AND rp.x IS NOT NULL""",
)
COURIER_HISTORY = _q(
    states("st", END),
    """
SELECT driver_id, rank::INT AS rank, job_id, status_id, create_time, start_time, end_time, restaurant_name, estimated_worth FROM (
  SELECT st.*, rp.name AS restaurant_name, p.estimated_worth,
    row_number() OVER (PARTITION BY st.driver_id ORDER BY st.job_id DESC) AS rank
  FROM st LEFT JOIN rest_places rp USING (restaurant_id) LEFT JOIN pricing p USING (job_id)
  WHERE st.status_id > 3 AND st.driver_id IS NOT NULL)
WHERE rank BETWEEN 1 AND 10""",
)
COURIER_STATS = _q(
    states("st", END),
    """
SELECT d.driver_id, coalesce(g.n, 0)::BIGINT AS n_jobs,
  CASE WHEN g.n IS NOT NULL THEN coalesce(g.secs, 0) END::BIGINT AS total_seconds,
  CASE WHEN g.n IS NOT NULL THEN coalesce(g.worth, 0) END::DECIMAL(15,2) AS total_worth
FROM (SELECT DISTINCT driver_id FROM couriers) d LEFT JOIN (
  SELECT st.driver_id, count(*) AS n, sum(epoch(st.end_time) - epoch(st.start_time)) AS secs, sum(p.estimated_worth) AS worth
  FROM st LEFT JOIN pricing p USING (job_id) WHERE st.status_id > 3 AND st.driver_id IS NOT NULL GROUP BY 1
) g USING (driver_id)""",
)
COURIER_DAILY_EARNINGS = _q(
    states("st", END),
    """
SELECT st.driver_id, CAST(st.end_time AS DATE) AS day, count(*)::BIGINT AS n_delivered,
  coalesce(sum(p.estimated_worth), 0)::DECIMAL(15,2) AS total_worth,
  coalesce(sum(epoch(st.end_time) - epoch(st.start_time)), 0)::BIGINT AS seconds_on_jobs
FROM st LEFT JOIN pricing p USING (job_id)
WHERE st.status_id = 4 AND st.driver_id IS NOT NULL AND st.end_time IS NOT NULL GROUP BY 1, 2""",
)
LIFECYCLE_DURATIONS = _q(
    states("st", END),
    """
SELECT rp.area_id, CAST(st.create_time AS DATE) AS day, count(*)::BIGINT AS n_delivered,
  avg(epoch(st.start_time) - epoch(st.create_time)) AS avg_accept_s,
  avg(epoch(st.payload_collected_time) - epoch(st.start_time)) AS avg_collect_s,
  avg(epoch(st.end_time) - epoch(st.payload_collected_time)) AS avg_deliver_s,
  max(epoch(st.end_time) - epoch(st.create_time))::BIGINT AS max_total_s
FROM st JOIN rest_places rp USING (restaurant_id)
WHERE st.status_id = 4 AND st.start_time IS NOT NULL AND st.payload_collected_time IS NOT NULL AND st.end_time IS NOT NULL
  AND rp.area_id IS NOT NULL
GROUP BY 1, 2""",
)
DAILY_AREA_KPIS = _q(
    states("st", END),
    """
SELECT rp.area_id, CAST(st.create_time AS DATE) AS day, count(*)::BIGINT AS n_jobs,
  count(*) FILTER (WHERE st.status_id = 4)::BIGINT AS n_delivered, count(*) FILTER (WHERE st.status_id = 5)::BIGINT AS n_closed,
  count(*) FILTER (WHERE st.status_id = 1)::BIGINT AS n_unassigned,
  coalesce(sum(j.payment_due) FILTER (WHERE NOT j.prepaid), 0)::DECIMAL(15,2) AS cash_due,
  avg(j.package_size) AS avg_package_size
FROM st JOIN rest_places rp USING (restaurant_id) JOIN jobs j USING (job_id)
WHERE rp.area_id IS NOT NULL GROUP BY 1, 2""",
)
ZONE_HANDOVER_FLOWS = _q(
    states("st", END),
    """
SELECT rp.area_id AS pickup_area_id, j.dropoff_area_id, date_trunc('hour', st.end_time) AS delivered_hour,
  count(*)::BIGINT AS n_delivered, count(DISTINCT st.driver_id)::BIGINT AS n_couriers,
  avg(epoch(st.end_time) - epoch(st.payload_collected_time)) AS avg_deliver_s
FROM st JOIN rest_places rp USING (restaurant_id) JOIN jobs j USING (job_id)
WHERE st.status_id = 4 AND st.end_time IS NOT NULL AND rp.area_id IS NOT NULL AND j.dropoff_area_id IS NOT NULL
GROUP BY 1, 2, 3""",
)
COURIER_UTILISATION = _q(
    states("st", END) + f""",
seen_min AS (
  SELECT DISTINCT driver_id, floor(epoch({_utc('captured')}) / 60)::BIGINT AS m
  FROM courier_pings
  WHERE coordinates IS NOT NULL AND {_utc('captured')} <= {END} AND driver_id IN (SELECT driver_id FROM couriers)
),
held AS (
  SELECT driver_id, floor(epoch(start_time) / 60)::BIGINT AS a,
    floor((epoch(CASE status_id WHEN 4 THEN end_time WHEN 5 THEN closed_time
      ELSE least({END}, coalesce(payload_collected_time, start_time) + INTERVAL 2 HOUR) END) - 1) / 60)::BIGINT AS b
  FROM st WHERE driver_id IS NOT NULL AND start_time IS NOT NULL AND status_id IN (2, 3, 4, 5)
),
marked AS (
  SELECT s.driver_id, s.m,
    EXISTS (SELECT 1 FROM held h WHERE h.driver_id = s.driver_id AND s.m BETWEEN h.a AND h.b) AS busy
  FROM seen_min s
)""",
    """
SELECT driver_id, CAST(to_timestamp(m * 60) AS DATE) AS day, count(*)::BIGINT AS seen_minutes,
  count(*) FILTER (WHERE busy)::BIGINT AS busy_minutes,
  (count(*) FILTER (WHERE busy))::DOUBLE / count(*) AS utilisation
FROM marked GROUP BY 1, 2""",
)
# Exact claim waits per zone and creation hour: the counts and mean of the
# claim latency report, and the sorted waits its percentiles are ranked in.
CLAIM_WAITS = _q(
    states("st", END),
    """
SELECT rp.area_id, date_trunc('hour', j.create_time) AS created_hour, count(*)::BIGINT AS n_jobs,
  count(f.claimed_at)::BIGINT AS n_claimed, avg(epoch(f.claimed_at) - epoch(j.create_time)) AS avg_claim_s,
  coalesce(list_sort(list(epoch(f.claimed_at) - epoch(j.create_time)) FILTER (WHERE f.claimed_at IS NOT NULL)), []) AS waits
FROM st_jobs j JOIN rest_places rp USING (restaurant_id) LEFT JOIN st_first f ON f.request_id = j.job_id
WHERE rp.area_id IS NOT NULL
GROUP BY 1, 2""",
)
EXPECTED_VOLUME = _q(
    """,
onb AS (
  SELECT p.*, CASE WHEN x IS NULL OR y IS NULL THEN 'bad_point'
    WHEN restaurant_id > min(restaurant_id) OVER (PARTITION BY x, y) THEN 'address_taken' ELSE 'accepted' END AS status
  FROM rest_places p
),
per_area AS (SELECT area_id, count(*)::BIGINT AS restaurants FROM onb WHERE status = 'accepted' AND area_id IS NOT NULL GROUP BY 1)""",
    """
SELECT area_id, CAST(d AS DATE) AS day, restaurants,
  restaurants * [1.3, 1, 1.1, 1, 3.2, 4, 3][isodow(d)]::DOUBLE * 53.1 * 1.0 AS expected_jobs
FROM per_area, (SELECT unnest(generate_series(TIMESTAMP '2025-04-28', TIMESTAMP '2025-05-04', INTERVAL 1 DAY)) AS d)""",
)

# --- maintenance -------------------------------------------------------------------

TABLE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT {k})::BIGINT AS distinct_first FROM {t}"
    for t, k in (
        ("delivery_areas", "area_id"), ("job_statuses", "status_id"), ("restaurants", "restaurant_id"),
        ("couriers", "driver_id"), ("delivery_requests", "request_id"), ("courier_claims", "claim_id"),
        ("job_events", "event_id"), ("courier_pings", "ping_id"), ("route_quotes", "quote_id"),
        ("area_forecasts", "forecast_id"), ("model_runs", "run_id"),
    )
)
COURIER_SAMPLE = """
SELECT driver_id, row_number() OVER (ORDER BY md5('42:' || CAST(driver_id AS VARCHAR)), driver_id)::INT AS rank
FROM (SELECT DISTINCT driver_id FROM couriers)
QUALIFY rank <= 10"""
HIGH_WATER_MARK = f"""
SELECT coalesce(max(l.requested_at), TIMESTAMP '1980-01-01 00:00:00') AS mark FROM (
  SELECT {_utc('requested_at')} AS requested_at, {_norm('account_email')} AS e FROM delivery_requests
  WHERE {_utc('received_at')} <= {LOADED_UNTIL}
) l WHERE (l.requested_at, l.e) IN (SELECT ({_utc('requested_at')}, {_norm('account_email')}) FROM delivery_requests)"""
BULK_APPEND = _q(
    states("tgt", LOADED_UNTIL),
    """
SELECT job_id, restaurant_id, create_time, NULL::BIGINT AS driver_id, 1 AS status_id, NULL::TIMESTAMP AS start_time,
  NULL::TIMESTAMP AS payload_collected_time, NULL::TIMESTAMP AS end_time, NULL::TIMESTAMP AS closed_time
FROM jobs WHERE job_id NOT IN (SELECT job_id FROM tgt)""",
)
CASCADE_DELETE = _q(
    states("st", END) + positions("pos", END),
    """
SELECT d.driver_id, coalesce(r.n, 0)::BIGINT AS referencing_jobs, coalesce(r.n, 0) = 0 AS deleted,
  CASE WHEN coalesce(r.n, 0) = 0 AND d.driver_id IN (SELECT driver_id FROM pos) THEN 1 ELSE 0 END AS positions_removed
FROM (SELECT DISTINCT driver_id FROM couriers WHERE NOT active) d
LEFT JOIN (SELECT driver_id, count(*) AS n FROM st WHERE driver_id IS NOT NULL GROUP BY 1) r USING (driver_id)""",
)

# Query name -> statement, for every query whose result SQL states exactly.
ORACLES: dict[str, str] = {
    "area_polygons": AREA_POLYGON_TEXT,
    "area_centroids": AREA_CENTROIDS,
    "restaurant_areas": RESTAURANT_AREAS,
    "dropoff_areas": DROPOFF_AREAS,
    "request_intake": REQUEST_INTAKE,
    "restaurant_onboarding": RESTAURANT_ONBOARDING,
    "restaurant_locations": RESTAURANT_LOCATIONS,
    "entity_locations": ENTITY_LOCATIONS,
    "courier_onboarding": COURIER_ONBOARDING,
    "account_resolution": ACCOUNT_RESOLUTION,
    "records_by_id": RECORDS_BY_ID,
    "claim_acceptance": CLAIM_DECISIONS,
    "job_state_fold": JOB_STATES,
    "courier_location_upsert": LAST_POSITIONS,
    "job_pricing": JOB_WORTH,
    "pending_by_area": PENDING_PER_AREA,
    "couriers_by_area": COURIERS_PER_AREA,
    "inbound_by_area": INBOUND_PER_AREA,
    "coverage_map": COVERAGE_MAP,
    "busy_couriers": BUSY_COURIERS,
    "idle_couriers": IDLE_COURIERS,
    "nearest_open_jobs": NEAREST_OPEN_JOBS,
    "dispatch_board": DISPATCH_BOARD,
    "courier_active_jobs": ACTIVE_JOBS_PER_COURIER,
    "pending_due_count": PENDING_DUE,
    "stalled_jobs": STALLED_JOBS,
    "hourly_demand_build": HOURLY_DEMAND_SERIES,
    "hourly_demand_merge": HOURLY_DEMAND_SERIES,
    "last_demand_hour": LAST_DEMAND_HOUR,
    "series_resample": DAILY_DEMAND,
    "series_union": SERIES_UNION,
    "training_slice": TRAINING_SLICE,
    "running_share": RUNNING_SHARE,
    "area_job_rate": AREA_JOB_RATE,
    "late_request_report": LATE_REQUESTS,
    "restaurant_demand_ranking": RESTAURANT_RANKING,
    "prediction_append": PREDICTION_APPEND,
    "current_forecasts": CURRENT_FORECASTS,
    "latest_forecast": LATEST_FORECAST,
    "area_opacity": AREA_OPACITY,
    "actuals_vs_forecasts": ACTUALS_VS_FORECASTS,
    "unforecast_hours": UNFORECAST_HOURS,
    "areas_with_forecasts": FORECAST_COUNTS,
    "persistence_forecast": PERSISTENCE_FORECAST,
    "rolling_aae": ROLLING_AAE,
    "rolling_alt_mape": ROLLING_ALT_MAPE,
    "forecast_scorecard": FORECAST_SCORECARD,
    "model_selection": MODEL_SELECTION,
    "trainable_areas": TRAINABLE_AREAS,
    "training_status": TRAINING_STATUS,
    "active_job_board": ACTIVE_JOB_BOARD,
    "open_job_offers": OPEN_JOB_OFFERS,
    "courier_history": COURIER_HISTORY,
    "courier_stats": COURIER_STATS,
    "courier_daily_earnings": COURIER_DAILY_EARNINGS,
    "job_lifecycle_durations": LIFECYCLE_DURATIONS,
    "daily_area_kpis": DAILY_AREA_KPIS,
    "zone_handover_flows": ZONE_HANDOVER_FLOWS,
    "courier_utilisation": COURIER_UTILISATION,
    "expected_volume": EXPECTED_VOLUME,
    "typed_table_scan": TABLE_COUNTS,
    "courier_sample": COURIER_SAMPLE,
    "load_high_water_mark": HIGH_WATER_MARK,
    "bulk_append": BULK_APPEND,
    "cascade_delete": CASCADE_DELETE,
}
