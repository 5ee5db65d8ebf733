"""Plain SQL statements of what some jobs return, for checking the Spark jobs against an independent engine.

Each statement runs in DuckDB over the raw feeds registered as views under their own names
(``card_taps``, ``cash_amounts``, ...). They are written in a different shape from the Spark code:
row-by-row recursion instead of a fold, analytic ranks instead of min-aggregates, integer cents instead
of decimal division. The statements share a few building blocks, defined first.
"""

from __future__ import annotations

# Service day (starts 04:00) and second on the 28-hour clock of a timestamp column.
SERVICE_DATE = "CAST({ts} - INTERVAL 4 HOUR AS DATE)"
SERVICE_SEC = "CAST(hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}) + CASE WHEN hour({ts}) < 4 THEN 86400 ELSE 0 END AS INTEGER)"


def _sd(ts: str) -> str:
    return SERVICE_DATE.format(ts=ts)


def _ss(ts: str) -> str:
    return SERVICE_SEC.format(ts=ts)


def _clock(col: str) -> str:
    """Seconds of an HH:MM:SS text whose hours may pass 23."""
    t = f"trim({col})"
    return (
        f"CASE WHEN len(string_split({t}, ':')) = 3 THEN "
        f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + TRY_CAST(split_part({t}, ':', 2) AS INTEGER) * 60 "
        f"+ TRY_CAST(split_part({t}, ':', 3) AS INTEGER) END"
    )


def _digits(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def _ymd(col: str) -> str:
    return f"CAST(TRY_STRPTIME(trim({col}), '%Y%m%d') AS DATE)"


CLEAN_CARD_TAPS_SQL = f"""
SELECT reseauoperation AS network,
       trim(num_serie_support) AS card_id,
       trim(code_produit_titre) AS product_code,
       CAST(dthr_operation AS DATE) AS calendar_date,
       {_sd('dthr_operation')} AS service_date,
       {_ss('dthr_operation')} AS service_sec,
       NULLIF(trim(num_service), '') AS declared_block,
       {_digits("regexp_replace(trim(code_ligne), '[^0-9]$', '')")} AS declared_route,
       {_digits("right(trim(nobus), 4)")} AS device,
       CASE WHEN upper(trim(code_produit_titre)) = 'GR15' THEN 6 ELSE 1 END AS riders
FROM card_taps
WHERE trim(ind_support_test) = '0' AND dthr_operation IS NOT NULL
"""

TAP_KEY = (
    "concat_ws('_', coalesce(card_id, ''), coalesce(strftime(service_date, '%Y-%m-%d'), ''), "
    "coalesce(CAST(service_sec AS VARCHAR), ''))"
)

SERVICE_DAY_CLOCK_SQL = f"""
SELECT dthr_operation,
       CAST(dthr_operation AS DATE) AS calendar_date,
       {_sd('dthr_operation')} AS service_date,
       {_ss('dthr_operation')} AS service_sec,
       CAST(hour(dthr_operation) AS INTEGER) AS hour24
FROM card_taps WHERE dthr_operation IS NOT NULL
"""

TAP_KEYS_SQL = f"""
WITH c AS ({CLEAN_CARD_TAPS_SQL})
SELECT {TAP_KEY} AS tap_id, card_id, service_date, service_sec FROM c
"""

CASH_RIDERSHIP_SQL = """
WITH a AS (SELECT *, CAST(round(amt * 100) AS BIGINT) AS cents FROM cash_amounts)
SELECT loc_n, id, tr_seq, amt,
       CAST(cents // 350 + CASE WHEN cents % 350 >= 165 THEN 1 ELSE 0 END AS INTEGER) AS riders
FROM a WHERE cents >= 165
"""

CASH_TAPS_SQL = f"""
WITH j AS (
  SELECT t.loc_n, t.id, t.tr_seq, t.ts, right(trim(t.bus), 4) AS bus4, trim(t.route) AS route, trim(t.run) AS run,
         CAST(round(a.amt * 100) AS BIGINT) AS cents
  FROM cash_transactions t JOIN cash_amounts a USING (loc_n, id, tr_seq)
),
k AS (
  SELECT *, {_sd('ts')} AS service_date, {_ss('ts')} AS service_sec, CAST(bus4 AS INTEGER) AS device,
         ROW_NUMBER() OVER (PARTITION BY {_sd('ts')}, CAST(bus4 AS INTEGER), {_ss('ts')}
                            ORDER BY loc_n, id, tr_seq) AS rn
  FROM j WHERE cents >= 165 AND regexp_full_match(bus4, '[0-9]{{4}}')
)
SELECT 'COMPT-' || strftime(service_date, '%Y-%m-%d') || '-' || CAST(service_sec AS VARCHAR) || '-' || bus4 AS card_id,
       33 AS network, 'COMPT' AS product_code, service_date, service_sec, device,
       CASE WHEN regexp_full_match(route, '[0-9]+') THEN CAST(least(TRY_CAST(route AS BIGINT), 9999) AS INTEGER) END
         AS declared_route,
       run AS declared_block,
       CAST(cents // 350 + CASE WHEN cents % 350 >= 165 THEN 1 ELSE 0 END AS INTEGER) AS riders
FROM k WHERE rn = 1
"""

UNION_TAPS_SQL = f"""
WITH c AS ({CLEAN_CARD_TAPS_SQL}), h AS ({CASH_TAPS_SQL})
SELECT {TAP_KEY} AS tap_id, card_id, network, product_code, service_date, service_sec, declared_route,
       declared_block, device, riders FROM c
UNION ALL
SELECT {TAP_KEY} AS tap_id, card_id, network, product_code, service_date, service_sec, declared_route,
       declared_block, device, riders FROM h
"""

DEDUPE_TAPS_SQL = f"""
WITH u AS ({UNION_TAPS_SQL}),
r AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY tap_id
    ORDER BY network NULLS LAST, declared_route NULLS LAST, device NULLS LAST, declared_block NULLS LAST,
             product_code NULLS LAST, riders) AS rn
  FROM u WHERE card_id IS NOT NULL
)
SELECT tap_id, card_id, network, product_code, service_date, service_sec, declared_route, declared_block, device,
       riders FROM r WHERE rn = 1
"""

TAP_SEQUENCE_SQL = f"""
WITH d AS ({DEDUPE_TAPS_SQL})
SELECT a.tap_id, a.card_id, a.service_date, a.service_sec,
       CAST((SELECT count(*) FROM d b WHERE b.card_id = a.card_id AND b.service_date = a.service_date
             AND b.service_sec <= a.service_sec) AS INTEGER) AS tap_seq
FROM d a
"""

BUS_SEQUENCE_SQL = f"""
WITH d AS ({DEDUPE_TAPS_SQL})
SELECT tap_id, network, service_sec,
       CAST(CASE WHEN network = 33 THEN ROW_NUMBER() OVER (
              PARTITION BY card_id, service_date, network = 33 ORDER BY service_sec) ELSE 0 END AS INTEGER) AS bus_seq
FROM d
"""


def _linked(taps_sql: str) -> str:
    """Journey numbers and tap types by walking each card-day's home-network taps one at a time."""
    return f"""
WITH RECURSIVE t AS (
  SELECT tap_id, card_id, service_date, service_sec, declared_route,
         ROW_NUMBER() OVER (PARTITION BY card_id, service_date ORDER BY service_sec) AS n
  FROM ({taps_sql}) x WHERE network = 33
),
walk AS (
  SELECT card_id, service_date, n, tap_id, 1 AS journey_no, 'Bj1' AS tap_type, service_sec AS a_sec,
         declared_route AS a_route, CAST([] AS INTEGER[]) AS used
  FROM t WHERE n = 1
  UNION ALL
  SELECT card_id, service_date, n, tap_id,
         CASE WHEN hop THEN journey_no ELSE journey_no + 1 END,
         CASE WHEN hop THEN 'Bjc' ELSE 'Bj1' END,
         CASE WHEN hop THEN a_sec ELSE service_sec END,
         CASE WHEN hop THEN a_route ELSE declared_route END,
         CASE WHEN hop THEN list_append(used, declared_route) ELSE CAST([] AS INTEGER[]) END
  FROM (
    SELECT t.card_id, t.service_date, t.n, t.tap_id, t.service_sec, t.declared_route, w.journey_no, w.a_sec,
           w.a_route, w.used,
           coalesce(t.service_sec - w.a_sec <= 5400 AND t.declared_route <> w.a_route
                    AND NOT list_contains(w.used, t.declared_route), false) AS hop
    FROM walk w JOIN t ON t.card_id = w.card_id AND t.service_date = w.service_date AND t.n = w.n + 1
  ) s
)
SELECT t.tap_id, t.card_id, t.service_date, t.service_sec, t.declared_route,
       CAST(w.journey_no AS INTEGER) AS journey_no, w.tap_type
FROM t JOIN walk w USING (tap_id)
"""


LINK_JOURNEYS_SQL = _linked(DEDUPE_TAPS_SQL)

_CARD_ONLY_DEDUPED = f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY tap_id
    ORDER BY network NULLS LAST, declared_route NULLS LAST, device NULLS LAST, declared_block NULLS LAST,
             product_code NULLS LAST, riders) AS rn
  FROM (SELECT {TAP_KEY} AS tap_id, * FROM ({CLEAN_CARD_TAPS_SQL}) c0) c1
  WHERE card_id IS NOT NULL
) c2 WHERE rn = 1
"""

JOURNEYS_PER_ROUTE_DAY_SQL = f"""
WITH l AS ({_linked(_CARD_ONLY_DEDUPED)})
SELECT service_date, declared_route AS route, count(*) AS taps,
       count(*) FILTER (WHERE tap_type = 'Bj1') AS journeys,
       count(*) FILTER (WHERE tap_type = 'Bjc') AS transfers
FROM l GROUP BY service_date, declared_route
"""

TRANSFER_FLOWS_SQL = f"""
WITH l AS ({LINK_JOURNEYS_SQL}),
d AS ({DEDUPE_TAPS_SQL}),
j AS (SELECT l.*, d.riders FROM l JOIN d USING (tap_id))
SELECT t.service_date, a.declared_route AS from_route, t.declared_route AS to_route, count(*) AS transfers,
       sum(t.riders) AS riders
FROM j t JOIN j a ON a.card_id = t.card_id AND a.service_date = t.service_date AND a.journey_no = t.journey_no
                 AND a.tap_type = 'Bj1'
WHERE t.tap_type = 'Bjc'
GROUP BY ALL
"""

VEHICLE_TAP_GAPS_SQL = f"""
WITH d AS ({DEDUPE_TAPS_SQL}),
r AS (
  SELECT tap_id, service_date, device, service_sec,
         CAST(ROW_NUMBER() OVER w AS INTEGER) AS vehicle_rank,
         CAST(LAG(service_sec) OVER w AS INTEGER) AS prev_sec
  FROM d WHERE network = 33 AND device IS NOT NULL
  WINDOW w AS (PARTITION BY service_date, device ORDER BY service_sec, tap_id)
)
SELECT *, CAST(service_sec - prev_sec AS INTEGER) AS gap FROM r
"""

BOARDING_CHAINS_SQL = f"""
WITH g AS ({VEHICLE_TAP_GAPS_SQL})
SELECT tap_id, service_date, device, service_sec,
       CAST(SUM(CASE WHEN prev_sec IS NULL OR gap > 12 THEN 1 ELSE 0 END) OVER (
         PARTITION BY service_date, device ORDER BY vehicle_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS INTEGER) AS chain_no
FROM g
"""

LATE_TAP_ARRIVALS_SQL = f"""
WITH c AS (
  SELECT {_sd('dthr_operation')} AS service_date, dthr_reception FROM card_taps
  WHERE dthr_operation IS NOT NULL AND dthr_reception IS NOT NULL
)
SELECT service_date, count(*) AS taps,
       count(*) FILTER (WHERE dthr_reception > CAST(service_date + 1 AS TIMESTAMP) + INTERVAL 4 HOUR) AS late,
       count(*) FILTER (WHERE dthr_reception > CAST(service_date + 16 AS TIMESTAMP) + INTERVAL 4 HOUR) AS settled_late,
       max(dthr_reception) AS last_received
FROM c GROUP BY service_date
"""

TAP_VALIDATION_SQL = """
SELECT trim(num_serie_support) AS card_id, dthr_operation, reseauoperation,
       CASE
         WHEN trim(ind_support_test) IS DISTINCT FROM '0' THEN 'test_card'
         WHEN num_serie_support IS NULL OR trim(num_serie_support) = '' THEN 'no_card'
         WHEN dthr_operation IS NULL THEN 'no_time'
         WHEN reseauoperation = 33
              AND NOT coalesce(regexp_full_match(regexp_replace(trim(code_ligne), '[^0-9]$', ''), '[0-9]+'), false)
           THEN 'bad_route'
         WHEN reseauoperation = 33 AND NOT coalesce(regexp_full_match(right(trim(nobus), 4), '[0-9]+'), false)
           THEN 'bad_bus'
       END AS reason
FROM card_taps
"""

DISPATCH_INTERVALS_SQL = f"""
SELECT {_ymd('sar_date')} AS service_date, trim(voiture) AS block, {_digits("right(trim(no_bus), 4)")} AS bus,
       {_clock('hre_dep')} AS start_sec, {_clock('hre_fin')} AS end_sec,
       trim(assignation) AS schedule_id, trim(type_service) AS service_type
FROM bus_dispatch
"""

DISPATCH_OCCURRENCES_SQL = f"""
SELECT service_date, block, bus, start_sec, end_sec,
       CAST(ROW_NUMBER() OVER (PARTITION BY service_date, block ORDER BY start_sec, end_sec, bus NULLS LAST)
            AS INTEGER) AS occurrence
FROM ({DISPATCH_INTERVALS_SQL}) d
"""

OBSERVED_TRIP_TIMES_SQL = f"""
WITH t AS (
  SELECT DISTINCT sdap_date, no_bus, trim(voiture) AS block, hre_pre_dep, hre_reel_arr FROM observed_trips
  WHERE ligne <> 0
),
s AS (
  SELECT {_ymd('sdap_date')} AS service_date, trim(voiture) AS block, {_clock('hre_pre_dep')} AS dep_sec,
         min({_clock('hre_reel_arr')}) AS obs_start
  FROM observed_stop_events GROUP BY ALL
)
SELECT {_ymd('t.sdap_date')} AS service_date, TRY_CAST(t.no_bus AS INTEGER) AS bus, t.block,
       {_clock('t.hre_pre_dep')} AS dep_sec, s.obs_start, {_clock('t.hre_reel_arr')} AS obs_end
FROM t LEFT JOIN s ON s.service_date = {_ymd('t.sdap_date')} AND s.block = t.block
                   AND s.dep_sec = {_clock('t.hre_pre_dep')}
"""

OBSERVED_STOP_TIMES_SQL = f"""
SELECT DISTINCT {_ymd('e.sdap_date')} AS service_date, trim(e.assignation) AS schedule_id, trim(e.voiture) AS block,
       e.ligne AS route, {_clock('e.hre_pre_dep')} AS dep_key, e.no_arret AS stop_id, e.position,
       {_clock('e.hre_reel_arr')} AS arr_sec, {_clock('e.hre_reel_dep')} AS dep_sec, s.coord_x AS x, s.coord_y AS y
FROM observed_stop_events e
LEFT JOIN (SELECT DISTINCT trim(assignation) AS a, no_arret, coord_x, coord_y FROM bus_stops) s
  ON s.a = trim(e.assignation) AND s.no_arret = e.no_arret
WHERE e.duree > 0
"""

CALENDAR_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday,
       strftime(d, '%Y%m%d') AS date_num
FROM generate_series(TIMESTAMP '2025-02-17', TIMESTAMP '2025-03-23', INTERVAL 1 DAY) g(d)
"""


def _branch(code: str, rank: int, keys: str, window: str, bus: str, src: str = "tr") -> str:
    """One matching rule: rides joined to trips on ``keys`` with the tap second inside ``window``."""
    return f"""
  SELECT r.tap_id, {rank} AS rk, '{code}' AS code, t.block, t.route, t.dep_sec, t.arr_sec, t.direction, t.pattern,
         t.trip_position, t.period, {bus} AS out_bus, t.bus AS trip_bus
  FROM rides r JOIN {src} t ON t.service_date = r.service_date AND {keys} AND r.service_sec {window}"""


def _winner(name: str) -> str:
    return f"""
{name} AS (
  SELECT * EXCLUDE (rn, trip_bus) FROM (
    SELECT c.*, ROW_NUMBER() OVER (
      PARTITION BY c.tap_id ORDER BY rk, abs(r.service_sec - c.dep_sec), c.block, c.dep_sec, c.trip_bus NULLS LAST) AS rn
    FROM {name}_c c JOIN rides r USING (tap_id)
  ) x WHERE rn = 1
)"""


_OBS = "BETWEEN t.obs_start AND t.obs_end"
_OBS_LEAD = "BETWEEN t.obs_start - 300 AND t.obs_end"
_SCH = "BETWEEN t.dep_sec AND t.arr_sec"
_SCH_LEAD = "BETWEEN t.dep_sec - 300 AND t.arr_sec"
_RB = "t.route = r.declared_route AND t.block = r.declared_block"
_R = "t.route = r.declared_route"

NETWORK_CTES = f"""
rng AS (
  SELECT min(day) AS a, max(day) AS b
  FROM (SELECT {_sd('dthr_operation')} AS day FROM card_taps UNION ALL SELECT {_sd('ts')} FROM cash_transactions)
),
days AS (SELECT CAST(g AS DATE) AS d FROM rng, generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY) x(g)),
cal AS (
  SELECT d AS service_date,
         (SELECT max(trim(v.assignation)) FROM schedule_versions v
          WHERE trim(v.assignation) <= strftime(d, '%Y%m%d') AND strftime(d, '%Y%m%d') <= trim(v.date_fin)) AS schedule_id,
         coalesce((SELECT min(trim(h.type_service)) FROM service_holidays h
                   WHERE trim(h.date_ferie) = strftime(d, '%Y%m%d') AND trim(h.type_service) LIKE 'F%'),
                  CASE dayofweek(d) WHEN 6 THEN 'SA' WHEN 0 THEN 'DI' ELSE 'SE' END) AS day_type,
         (SELECT min(trim(h.type_service)) FROM service_holidays h
          WHERE trim(h.date_ferie) = strftime(d, '%Y%m%d') AND trim(h.type_service) LIKE 'F%') AS holiday
  FROM days
),
trips AS (
  SELECT DISTINCT c.service_date, c.schedule_id, c.day_type, s.ligne AS route, trim(s.voiture) AS block,
         s.periode AS period, {_clock('s.hre_pre_dep')} AS dep_sec, {_clock('s.hre_pre_arr')} AS arr_sec,
         s.no_seq_course AS trip_seq, s.no_voyage AS loop_no, s.direction, s.trace AS pattern, s.pos_arr AS last_pos
  FROM scheduled_trips s JOIN cal c ON trim(s.assignation) = c.schedule_id AND trim(s.type_service) = c.day_type
  WHERE s.ligne <> 0
),
disp AS (
  SELECT DISTINCT d.service_date, d.block, d.bus, d.start_sec, d.end_sec FROM ({DISPATCH_INTERVALS_SQL}) d, rng
  WHERE d.service_date BETWEEN rng.a AND rng.b
),
spans AS (
  SELECT t.service_date, t.block, d.bus, min(t.trip_seq) AS first_seq, max(t.trip_seq) AS last_seq,
         min(t.dep_sec) AS span_start, max(t.arr_sec) AS span_end
  FROM trips t JOIN disp d ON d.service_date = t.service_date AND d.block = t.block
   AND d.start_sec <= t.dep_sec AND t.arr_sec <= d.end_sec
  GROUP BY t.service_date, t.block, d.bus
),
op AS (
  SELECT t.*, s.bus,
         CASE WHEN t.trip_seq = s.first_seq THEN 1 WHEN t.trip_seq = s.last_seq THEN 2 ELSE 0 END AS trip_position
  FROM trips t JOIN spans s ON s.service_date = t.service_date AND s.block = t.block
   AND t.trip_seq BETWEEN s.first_seq AND s.last_seq
),
obs AS (
  SELECT service_date, block, dep_sec, bus AS obs_bus, obs_start, obs_end FROM (
    SELECT o.*, ROW_NUMBER() OVER (PARTITION BY service_date, block, dep_sec
                                   ORDER BY bus NULLS LAST, obs_start NULLS LAST, obs_end NULLS LAST) AS rn
    FROM ({OBSERVED_TRIP_TIMES_SQL}) o
  ) x WHERE rn = 1
),
tr AS (SELECT op.*, obs.obs_bus, obs.obs_start, obs.obs_end FROM op LEFT JOIN obs USING (service_date, block, dep_sec)),
rides AS (
  SELECT d.tap_id, d.service_date, d.service_sec, d.declared_route, d.declared_block, d.device, ch.chain_no
  FROM ({DEDUPE_TAPS_SQL}) d LEFT JOIN ({BOARDING_CHAINS_SQL}) ch USING (tap_id), rng
  WHERE d.network = 33 AND d.service_date BETWEEN rng.a AND rng.b
)
"""

MATCH_CTES = f"""
first_c AS (
  {_branch('A10', 1, f't.obs_bus = r.device AND {_RB}', _OBS, 't.bus')}
  UNION ALL {_branch('A20', 2, f't.obs_bus = r.device AND {_R}', _OBS, 't.bus')}
  UNION ALL {_branch('A30', 3, 't.obs_bus = r.device', _OBS, 't.bus')}
  UNION ALL {_branch('A11', 4, f't.obs_bus = r.device AND {_RB}', _OBS_LEAD, 't.bus')}
  UNION ALL {_branch('A21', 5, f't.obs_bus = r.device AND {_R}', _OBS_LEAD, 't.bus')}
  UNION ALL {_branch('A31', 6, 't.obs_bus = r.device', _OBS_LEAD, 't.bus')}
  UNION ALL {_branch('B10', 7, f't.bus = r.device AND {_RB}', _SCH, 't.bus')}
  UNION ALL {_branch('B20', 8, f't.bus = r.device AND {_R}', _SCH, 't.bus')}
  UNION ALL {_branch('B30', 9, 't.bus = r.device', _SCH, 't.bus')}
  UNION ALL {_branch('B11', 10, f't.bus = r.device AND {_RB}', _SCH_LEAD, 't.bus')}
  UNION ALL {_branch('B21', 11, f't.bus = r.device AND {_R}', _SCH_LEAD, 't.bus')}
  UNION ALL {_branch('B31', 12, 't.bus = r.device', _SCH_LEAD, 't.bus')}
  UNION ALL {_branch('A40', 13, _RB, _OBS, 'r.device')}
  UNION ALL {_branch('A41', 14, _RB, _OBS_LEAD, 'r.device')}
  UNION ALL {_branch('B40', 15, _RB, _SCH, 'r.device')}
  UNION ALL {_branch('B41', 16, _RB, _SCH_LEAD, 'r.device')}
),
{_winner('first')},
donors AS (
  SELECT DISTINCT r.service_date, r.declared_route, r.device, r.declared_block, f.block, f.route, f.dep_sec, f.arr_sec,
         f.direction, f.pattern, f.trip_position, f.period, f.out_bus AS bus
  FROM rides r JOIN first f USING (tap_id)
),
left1 AS (SELECT * FROM rides WHERE tap_id NOT IN (SELECT tap_id FROM first)),
donor_c AS (
  SELECT r.tap_id, 17 AS rk, 'C11' AS code, t.block, t.route, t.dep_sec, t.arr_sec, t.direction, t.pattern,
         t.trip_position, t.period, t.bus AS out_bus, t.bus AS trip_bus
  FROM left1 r JOIN donors t ON t.service_date = r.service_date AND t.declared_route = r.declared_route
   AND t.device = r.device AND t.declared_block = r.declared_block
  WHERE t.trip_position = 1 AND r.service_sec > t.dep_sec - 1200 AND r.service_sec <= t.dep_sec
  UNION ALL
  SELECT r.tap_id, 18, 'C21', t.block, t.route, t.dep_sec, t.arr_sec, t.direction, t.pattern, t.trip_position,
         t.period, t.bus, t.bus
  FROM left1 r JOIN donors t ON t.service_date = r.service_date AND t.declared_route = r.declared_route
   AND t.device = r.device AND t.declared_block = r.declared_block
  WHERE r.service_sec BETWEEN t.dep_sec - 900 AND t.dep_sec
  UNION ALL
  SELECT r.tap_id, 19, 'C31', t.block, t.route, t.dep_sec, t.arr_sec, t.direction, t.pattern, t.trip_position,
         t.period, t.bus, t.bus
  FROM left1 r JOIN donors t ON t.service_date = r.service_date AND t.declared_route = r.declared_route
   AND t.device = r.device AND t.declared_block = r.declared_block
  WHERE t.trip_position = 2 AND r.service_sec BETWEEN t.dep_sec AND t.arr_sec + 900
),
{_winner('donor')},
left2 AS (SELECT * FROM left1 WHERE tap_id NOT IN (SELECT tap_id FROM donor)),
route_c AS (
  {_branch('D10', 20, 't.bus IS NULL AND t.route = r.declared_route', _SCH, 'r.device').replace('FROM rides r', 'FROM left2 r')}
  UNION ALL {_branch('D11', 21, 't.bus IS NULL AND t.route = r.declared_route', _SCH_LEAD, 'r.device').replace('FROM rides r', 'FROM left2 r')}
  UNION ALL {_branch('E10', 22, _R, _SCH, 'r.device').replace('FROM rides r', 'FROM left2 r')}
  UNION ALL {_branch('E11', 23, _R, 'BETWEEN t.dep_sec - 600 AND t.arr_sec', 'r.device').replace('FROM rides r', 'FROM left2 r')}
),
{_winner('route')},
left3 AS (SELECT * FROM left2 WHERE tap_id NOT IN (SELECT tap_id FROM route)),
extra AS (
  SELECT tap_id, 24 AS rk, 'EXT' AS code, 'EXT' AS block, declared_route AS route, CAST(NULL AS INTEGER) AS dep_sec,
         CAST(NULL AS INTEGER) AS arr_sec, 'R' AS direction, CAST(NULL AS INTEGER) AS pattern,
         CAST(NULL AS INTEGER) AS trip_position, 'HP' AS period, device AS out_bus
  FROM left3 WHERE declared_route BETWEEN 500 AND 699 AND dayofweek(service_date) = 4
   AND service_sec BETWEEN 43200 AND 50400
),
won AS (
  SELECT * FROM first UNION ALL SELECT * FROM donor UNION ALL SELECT * FROM route UNION ALL SELECT * FROM extra
),
m AS (SELECT r.tap_id, r.service_date, r.service_sec, r.device, r.chain_no, w.* EXCLUDE (tap_id)
      FROM rides r LEFT JOIN won w USING (tap_id)),
chain_top AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT service_date, device, chain_no, code, block, route, dep_sec, arr_sec, direction, pattern, trip_position,
           period, out_bus,
           ROW_NUMBER() OVER (PARTITION BY service_date, device, chain_no ORDER BY dep_sec DESC, service_sec, tap_id) AS rn
    FROM m WHERE dep_sec IS NOT NULL AND chain_no IS NOT NULL AND device IS NOT NULL
  ) x WHERE rn = 1
)
"""

MATCH_SELECT = """
SELECT m.tap_id,
       CASE WHEN l.dep_sec > m.dep_sec THEN 'CHA' ELSE m.code END AS match_code,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.out_bus ELSE m.out_bus END AS bus,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.block ELSE m.block END AS block,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.route ELSE m.route END AS route,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.dep_sec ELSE m.dep_sec END AS dep_sec,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.arr_sec ELSE m.arr_sec END AS arr_sec,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.direction ELSE m.direction END AS direction,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.pattern ELSE m.pattern END AS pattern,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.trip_position ELSE m.trip_position END AS trip_position,
       CASE WHEN l.dep_sec > m.dep_sec THEN l.period ELSE m.period END AS period
FROM m LEFT JOIN chain_top l ON l.service_date = m.service_date AND l.device = m.device AND l.chain_no = m.chain_no
"""

MATCH_TRIPS_SQL = f"""
WITH {NETWORK_CTES},
{MATCH_CTES}
{MATCH_SELECT}
"""


SERVICE_CALENDAR_SQL = f"""
WITH {NETWORK_CTES}
SELECT service_date AS date, schedule_id, CASE WHEN holiday IS NOT NULL THEN 'FE' ELSE day_type END AS service_type,
       day_type AS detailed_type,
       coalesce(month(TRY_STRPTIME(schedule_id, '%Y%m%d')) IN (6, 7), false) AS school_break
FROM cal
"""

DATED_SCHEDULED_TRIPS_SQL = f"""
WITH {NETWORK_CTES}
SELECT service_date, schedule_id, day_type AS service_type, route, block, period, dep_sec, arr_sec, trip_seq, loop_no,
       direction, pattern, last_pos
FROM trips
"""

BLOCK_SPANS_SQL = f"""
WITH {NETWORK_CTES}
SELECT service_date, block, bus, first_seq, last_seq, span_start, span_end FROM spans
"""

OPERATED_TRIPS_SQL = f"""
WITH {NETWORK_CTES}
SELECT service_date, block, dep_sec, arr_sec, route, trip_seq, direction, pattern, period, bus, trip_position FROM op
"""

ATTACH_OBSERVED_TIMES_SQL = f"""
WITH {NETWORK_CTES}
SELECT service_date, block, dep_sec, bus, obs_bus, obs_start, obs_end FROM tr
"""

ASSIGN_BUSES_SQL = f"""
WITH {NETWORK_CTES}
SELECT DISTINCT t.service_date, t.block, t.dep_sec, d.bus, d.block IS NOT NULL AS contained
FROM trips t LEFT JOIN disp d ON d.service_date = t.service_date AND d.block = t.block
 AND d.start_sec <= t.dep_sec AND t.arr_sec <= d.end_sec
"""

ACTIVE_STOPS_SQL = f"""
WITH {NETWORK_CTES}
SELECT DISTINCT c.service_date, c.schedule_id, s.no_arret AS stop_id, s.coord_x AS x, s.coord_y AS y
FROM cal c JOIN bus_stops s ON trim(s.assignation) = c.schedule_id
"""

LOOP_TRIPS_SQL = f"""
WITH {NETWORK_CTES}
SELECT t.service_date, t.block, t.dep_sec, t.route, t.loop_no, n.dep_sec AS next_dep_sec, n.direction AS next_direction,
       n.pattern AS next_pattern, t.last_pos AS first_last_pos
FROM trips t JOIN trips n ON n.service_date = t.service_date AND n.schedule_id = t.schedule_id
 AND n.day_type = t.day_type AND n.block = t.block AND n.trip_seq = t.trip_seq + 1 AND n.route = t.route
 AND n.loop_no = t.loop_no
"""

BUS_RIDES_SQL = f"""
WITH {NETWORK_CTES}
SELECT r.tap_id, d.card_id, r.service_date, r.service_sec, d.product_code, CAST(NULL AS VARCHAR) AS product_name,
       c.schedule_id, c.day_type AS detailed_type
FROM rides r JOIN ({DEDUPE_TAPS_SQL}) d USING (tap_id) LEFT JOIN cal c ON c.service_date = r.service_date
"""

TIME_PERIOD_BANDS_SQL = f"""
SELECT tap_id, service_sec,
       CASE WHEN service_sec BETWEEN 14400 AND 21599 THEN 'MA' WHEN service_sec BETWEEN 21600 AND 32399 THEN 'AM'
            WHEN service_sec BETWEEN 32400 AND 55799 THEN 'HP' WHEN service_sec BETWEEN 55800 AND 66599 THEN 'PM'
            WHEN service_sec > 66599 THEN 'SO' ELSE '' END AS period
FROM ({_CARD_ONLY_DEDUPED}) d WHERE network = 33
"""

METRO_TAPS_SQL = f"""
WITH {NETWORK_CTES},
seq AS (SELECT q.*, d.network, d.device FROM ({TAP_SEQUENCE_SQL}) q JOIN ({DEDUPE_TAPS_SQL}) d USING (tap_id))
SELECT q.tap_id, q.card_id, q.service_date, q.service_sec, q.tap_seq, m.no_station AS station, m.coord_x AS x,
       m.coord_y AS y
FROM seq q JOIN metro_stations m ON m.no_station = q.device, rng
WHERE q.network <> 33 AND q.tap_seq > 1 AND q.service_date BETWEEN rng.a AND rng.b
"""


def _pick(name: str, cands: str, order: str) -> str:
    """Per ride, the first candidate row by ``order`` (ties broken by the stop's coordinates)."""
    return f"""
{name} AS (
  SELECT tap_id, stop_id, position, x, y, method FROM (
    SELECT c.*, ROW_NUMBER() OVER (PARTITION BY c.tap_id ORDER BY {order}, c.x NULLS FIRST, c.y NULLS FIRST) AS rn
    FROM ({cands}) c
  ) z WHERE rn = 1
)"""


def _state(name: str, prev: str, winners: str, override: bool) -> str:
    """Rides' boarding after a rule: the winner replaces the previous stop (always, or only when unset)."""
    take = "w.tap_id IS NOT NULL" if override else "w.tap_id IS NOT NULL AND p.stop IS NULL"
    return f"""
{name} AS (
  SELECT p.tap_id,
         CASE WHEN {take} THEN w.stop_id ELSE p.stop END AS stop,
         CASE WHEN {take} THEN w.position ELSE p.position END AS position,
         CASE WHEN {take} THEN w.x ELSE p.x END AS x,
         CASE WHEN {take} THEN w.y ELSE p.y END AS y,
         CASE WHEN {take} THEN w.method ELSE p.method END AS method
  FROM {prev} p LEFT JOIN {winners} w USING (tap_id)
)"""


def _unset(state: str) -> str:
    return f"(SELECT r.* FROM mr r JOIN {state} b USING (tap_id) WHERE b.stop IS NULL)"


def _low(state: str) -> str:
    return f"(SELECT r.*, b.method AS bm FROM mr r JOIN {state} b USING (tap_id) WHERE b.method < 2 OR b.method IS NULL)"


_EITHER = "(SELECT DISTINCT q.*, cb FROM {src} q, unnest([q.block, q.declared_block]) u(cb) WHERE cb IS NOT NULL)"

BOARDING_CTES = f"""
{NETWORK_CTES},
{MATCH_CTES},
matched AS ({MATCH_SELECT}),
mr AS (
  SELECT r.tap_id, d.card_id, r.service_date,
         CAST(r.service_date + CASE WHEN r.service_sec >= 86400 THEN 1 ELSE 0 END AS DATE) AS calendar_date,
         r.service_sec, CASE WHEN r.service_sec >= 86400 THEN r.service_sec - 86400 ELSE r.service_sec END AS wall_sec,
         m.route, m.block, r.declared_block, r.declared_route, m.dep_sec, m.direction, r.device, r.chain_no
  FROM rides r JOIN matched m USING (tap_id) JOIN ({DEDUPE_TAPS_SQL}) d USING (tap_id)
),
stops_day AS (
  SELECT DISTINCT c.service_date, s.no_arret AS stop_id, s.coord_x AS x, s.coord_y AS y
  FROM cal c JOIN bus_stops s ON trim(s.assignation) = c.schedule_id
),
dst AS (
  SELECT DISTINCT c.service_date, c.schedule_id, c.day_type AS service_type, t.route, trim(s.voiture) AS block,
         {_clock('s.hre_pre_dep')} AS dep_sec,
         s.no_arret AS stop_id, s.position, {_clock('s.hre_pre_arret')} AS stop_sec, s.tmps_par_pre AS run_sec,
         trim(s.info_acces) AS stop_role, t.direction, a.x, a.y
  FROM scheduled_stop_times s
  JOIN cal c ON trim(s.assignation) = c.schedule_id AND trim(s.type_service) = c.day_type
  JOIN (SELECT DISTINCT service_date, schedule_id, day_type, block, dep_sec, route, direction FROM trips) t
    ON t.service_date = c.service_date AND t.schedule_id = c.schedule_id AND t.day_type = c.day_type
   AND t.block = trim(s.voiture) AND t.dep_sec = {_clock('s.hre_pre_dep')}
  JOIN stops_day a ON a.service_date = c.service_date AND a.stop_id = s.no_arret
),
ev AS (
  SELECT DISTINCT {_ymd('e.sdap_date')} AS ev_date, trim(e.voiture) AS block, e.ligne AS route, e.no_arret AS stop_id,
         e.position, {_clock('e.hre_reel_arr')} AS arr_sec, {_clock('e.hre_reel_dep')} AS dep_sec,
         coalesce(s.coord_x, e.coord_x_reel) AS x, coalesce(s.coord_y, e.coord_y_reel) AS y
  FROM observed_stop_events e
  LEFT JOIN (SELECT DISTINCT trim(assignation) AS a, no_arret, coord_x, coord_y FROM bus_stops) s
    ON s.a = trim(e.assignation) AND s.no_arret = e.no_arret, rng
  WHERE trim(e.sdap_date) BETWEEN strftime(rng.a, '%Y%m%d') AND strftime(rng.b + 1, '%Y%m%d')
),
s0 AS (
  SELECT tap_id, CAST(NULL AS INTEGER) AS stop, CAST(NULL AS INTEGER) AS position, CAST(NULL AS BIGINT) AS x,
         CAST(NULL AS BIGINT) AS y, CAST(NULL AS INTEGER) AS method FROM mr
),
{_pick('w1', "SELECT r.tap_id, t.stop_id, t.position, t.x, t.y, 6 AS method FROM mr r JOIN dst t ON t.service_date = r.service_date AND t.block = r.block AND t.dep_sec = r.dep_sec WHERE r.route = 45 AND t.position = 1", "c.stop_id")},
{_state('s1', 's0', 'w1', False)},
{_pick('w2', "SELECT r.tap_id, e.stop_id, e.position, e.x, e.y, 2 AS method, r.wall_sec - e.arr_sec AS lag FROM mr r JOIN ev e ON e.ev_date = r.calendar_date AND e.route = r.route AND e.block = r.block WHERE r.wall_sec BETWEEN e.arr_sec AND e.dep_sec + 15", "c.lag, c.position, c.stop_id")},
{_state('s2', 's1', 'w2', True)},
{_pick('w3', "SELECT r.tap_id, e.stop_id, e.position, e.x, e.y, 2 AS method, r.service_sec - e.arr_sec AS lag FROM " + _unset('s2') + " r JOIN ev e ON e.ev_date = r.service_date AND e.route = r.route AND e.block = r.block WHERE r.service_sec BETWEEN e.arr_sec AND e.dep_sec + 15", "c.lag, c.position, c.stop_id")},
{_state('s3', 's2', 'w3', False)},
{_pick('w4', "SELECT r.tap_id, t.stop_id, t.position, t.x, t.y, 1 AS method, abs(r.service_sec - t.stop_sec) AS gap FROM " + _EITHER.format(src=_unset('s3')) + " r JOIN dst t ON t.service_date = r.service_date AND t.block = r.cb AND t.dep_sec = r.dep_sec WHERE r.service_sec BETWEEN t.stop_sec - 40 AND t.stop_sec + t.run_sec", "c.gap, c.position, c.stop_id")},
{_state('s4', 's3', 'w4', False)},
{_pick('w5', "SELECT r.tap_id, t.stop_id, t.position, t.x, t.y, 1 AS method FROM " + _EITHER.format(src=_unset('s4')) + " r JOIN dst t ON t.service_date = r.service_date AND t.block = r.cb AND t.dep_sec = r.dep_sec WHERE t.position = 1 AND r.service_sec >= r.dep_sec - 900 AND r.service_sec < r.dep_sec", "c.position, c.stop_id")},
{_state('s5', 's4', 'w5', False)},
{_pick('w6', "SELECT r.tap_id, t.stop_id, t.position, t.x, t.y, 1 AS method, abs(r.service_sec - t.stop_sec) AS gap FROM " + _EITHER.format(src=_unset('s5')) + " r JOIN dst t ON t.service_date = r.service_date AND t.block = r.cb AND t.route = r.declared_route WHERE r.service_sec BETWEEN t.stop_sec - 20 AND t.stop_sec + t.run_sec", "c.gap, c.position, c.stop_id")},
{_state('s6', 's5', 'w6', False)},
voters AS (
  SELECT r.card_id, r.route, r.direction, r.service_date AS h_date, r.service_sec AS h_sec, b.stop AS stop_id
  FROM mr r JOIN s6 b USING (tap_id) WHERE b.method = 2
),
elig AS (SELECT * FROM {_low('s6')} q WHERE q.route IS NOT NULL AND q.direction IS NOT NULL),
votes AS (
  SELECT e.tap_id, v.stop_id, count(*) AS votes
  FROM elig e JOIN voters v ON v.card_id = e.card_id AND v.route = e.route AND v.direction = e.direction
  WHERE v.h_date BETWEEN e.service_date - 21 AND e.service_date - 1 AND abs(v.h_sec - e.service_sec) <= 600
  GROUP BY e.tap_id, v.stop_id
),
on_trip AS (
  SELECT tap_id, stop_id, min(position) AS position FROM (
    SELECT r.tap_id, t.stop_id, t.position FROM {_EITHER.format(src="(SELECT * FROM elig WHERE dep_sec IS NOT NULL)")} r
    JOIN dst t ON t.service_date = r.service_date AND t.block = r.cb AND t.dep_sec = r.dep_sec
  ) z GROUP BY tap_id, stop_id
),
w7 AS (
  SELECT tap_id, stop_id, position, x, y, 3 AS method, votes FROM (
    SELECT v.tap_id, v.stop_id, o.position, t.x, t.y, v.votes,
           ROW_NUMBER() OVER (PARTITION BY v.tap_id ORDER BY v.votes DESC, v.stop_id, o.position, t.x NULLS FIRST,
                                                      t.y NULLS FIRST) AS rn
    FROM votes v JOIN on_trip o USING (tap_id, stop_id)
    JOIN elig e USING (tap_id)
    JOIN (SELECT DISTINCT service_date, stop_id, x, y FROM stops_day) t
      ON t.service_date = e.service_date AND t.stop_id = v.stop_id
  ) z WHERE rn = 1
),
{_state('s7', 's6', 'w7', True)},
donors8 AS (
  SELECT service_date, device, chain_no, route, stop, position, x, y FROM (
    SELECT r.service_date, r.device, r.chain_no, r.route, b.*,
           ROW_NUMBER() OVER (PARTITION BY r.service_date, r.device, r.chain_no, r.route
                              ORDER BY r.service_sec, r.tap_id) AS rn
    FROM mr r JOIN s7 b USING (tap_id)
    WHERE b.method = 2 AND r.chain_no IS NOT NULL AND r.device IS NOT NULL AND r.route IS NOT NULL
  ) z WHERE rn = 1
),
w8 AS (
  SELECT q.tap_id, d.stop AS stop_id, d.position, d.x, d.y, 4 AS method
  FROM {_low('s7')} q JOIN donors8 d ON d.service_date = q.service_date AND d.device = q.device
   AND d.chain_no = q.chain_no AND d.route = q.route
),
{_state('s8', 's7', 'w8', True)},
donors9 AS (
  SELECT service_date, device, chain_no, route, stop, position, x, y, method FROM (
    SELECT r.service_date, r.device, r.chain_no, r.route, b.*,
           ROW_NUMBER() OVER (PARTITION BY r.service_date, r.device, r.chain_no, r.route
                              ORDER BY r.service_sec, r.tap_id) AS rn
    FROM mr r JOIN s8 b USING (tap_id)
    WHERE b.method = 1 AND r.chain_no IS NOT NULL AND r.device IS NOT NULL AND r.route IS NOT NULL
  ) z WHERE rn = 1
),
w9 AS (
  SELECT q.tap_id, d.stop AS stop_id, d.position, d.x, d.y, d.method
  FROM {_unset('s8')} q JOIN donors9 d ON d.service_date = q.service_date AND d.device = q.device
   AND d.chain_no = q.chain_no AND d.route = q.route
),
{_state('s9', 's8', 'w9', False)}
"""

INFER_BOARDINGS_SQL = f"""
WITH {BOARDING_CTES}
SELECT tap_id, stop AS board_stop, position AS board_position, x AS board_x, y AS board_y, method AS board_method
FROM s9
"""



def _choose(name: str, cands: str) -> str:
    """One alighting stop per ride among candidate stops of either direction (nearest, or first reached
    when the two directions' nearest stops are within 100 m of each other)."""
    return f"""
{name}_dir AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, ROW_NUMBER() OVER (PARTITION BY c.tap_id, c.direction
                                   ORDER BY c.d2, c.loop_position, c.stop_id, c.x, c.y) AS rn
    FROM ({cands}) c
  ) z WHERE rn = 1
),
{name}_two AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tap_id ORDER BY d2, loop_position, stop_id, x, y) AS k
  FROM {name}_dir
),
{name} AS (
  SELECT a.tap_id, a.kind,
         CASE WHEN b.tap_id IS NOT NULL AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 10000
                   AND b.loop_position < a.loop_position THEN b.stop_id ELSE a.stop_id END AS stop_id,
         CASE WHEN b.tap_id IS NOT NULL AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 10000
                   AND b.loop_position < a.loop_position THEN b.loop_position ELSE a.loop_position END AS loop_position
  FROM {name}_two a LEFT JOIN {name}_two b ON b.tap_id = a.tap_id AND b.k = 2
  WHERE a.k = 1
)"""


def _apply_alight(name: str, prev: str, winners: str, method: str) -> str:
    return f"""
{name} AS (
  SELECT p.tap_id,
         CASE WHEN w.tap_id IS NOT NULL AND p.am IS NULL THEN w.stop_id ELSE p.astop END AS astop,
         CASE WHEN w.tap_id IS NOT NULL AND p.am IS NULL THEN {method} ELSE p.am END AS am
  FROM {prev} p LEFT JOIN {winners} w USING (tap_id)
)"""


def _rejects(name: str, prev: str) -> str:
    return f"""
{name} AS (
  SELECT p.tap_id,
         CASE WHEN p.astop = b.board_stop THEN NULL
              WHEN (sx.x - b.board_x) * (sx.x - b.board_x) + (sx.y - b.board_y) * (sx.y - b.board_y) < 90000 THEN NULL
              ELSE p.astop END AS astop,
         CASE WHEN p.astop = b.board_stop THEN 0
              WHEN (sx.x - b.board_x) * (sx.x - b.board_x) + (sx.y - b.board_y) * (sx.y - b.board_y) < 90000 THEN 0
              ELSE p.am END AS am
  FROM {prev} p JOIN br b USING (tap_id)
  LEFT JOIN (SELECT service_date, stop_id, arg_min(x, (x, y)) AS x, arg_min(y, (x, y)) AS y FROM stops_day
             GROUP BY ALL) sx
    ON sx.service_date = b.service_date AND sx.stop_id = p.astop
)"""


ALIGHTING_CTES = f"""
{BOARDING_CTES},
seqd AS (SELECT q.tap_id, q.tap_seq, d.network, d.device FROM ({TAP_SEQUENCE_SQL}) q JOIN ({DEDUPE_TAPS_SQL}) d USING (tap_id)),
br AS (
  SELECT r.tap_id, r.card_id, r.service_date, r.service_sec, q.tap_seq, r.route, r.declared_route, r.block, r.dep_sec,
         r.direction, b.stop AS board_stop, b.position AS board_position, b.x AS board_x, b.y AS board_y
  FROM mr r JOIN s9 b USING (tap_id) JOIN seqd q USING (tap_id)
),
metro AS (
  SELECT r.tap_id, r.card_id, r.service_date, q.tap_seq, r.service_sec, m.coord_x AS tx, m.coord_y AS ty
  FROM seqd q JOIN ({DEDUPE_TAPS_SQL}) r USING (tap_id) JOIN metro_stations m ON m.no_station = q.device, rng
  WHERE q.network <> 33 AND q.tap_seq > 1 AND r.service_date BETWEEN rng.a AND rng.b
),
ds AS (
  SELECT service_date, block, dep_sec, stop_id, position AS loop_position, direction, stop_sec, x, y,
         true AS own_trip, dep_sec AS src_dep, position AS src_pos FROM dst
  UNION
  SELECT l.service_date, l.block, l.dep_sec, n.stop_id, n.position + l.first_last_pos, n.direction, n.stop_sec, n.x, n.y,
         false, n.dep_sec, n.position
  FROM (
    SELECT t.service_date, t.block, t.dep_sec, n2.dep_sec AS next_dep_sec, t.last_pos AS first_last_pos
    FROM trips t JOIN trips n2 ON n2.service_date = t.service_date AND n2.schedule_id = t.schedule_id
     AND n2.day_type = t.day_type AND n2.block = t.block AND n2.trip_seq = t.trip_seq + 1 AND n2.route = t.route
     AND n2.loop_no = t.loop_no
  ) l
  JOIN dst n ON n.service_date = l.service_date AND n.block = l.block AND n.dep_sec = l.next_dep_sec
),
dwell AS (
  SELECT {_ymd('sdap_date')} AS service_date, trim(voiture) AS block, {_clock('hre_pre_dep')} AS dep_key, position,
         min({_clock('hre_reel_dep')}) AS obs_dep
  FROM observed_stop_events WHERE duree > 0 GROUP BY ALL
),
ev_keys AS (
  SELECT {_ymd('e.sdap_date')} AS ev_date, trim(e.voiture) AS block, {_clock('e.hre_pre_dep')} AS dep_key
  FROM observed_stop_events e, rng
  WHERE trim(e.sdap_date) BETWEEN strftime(rng.a, '%Y%m%d') AND strftime(rng.b + 1, '%Y%m%d')
),
seen AS (SELECT DISTINCT ev_date AS service_date, block, dep_key FROM ev_keys),
loop_seen AS (
  SELECT DISTINCT d.service_date, d.block, d.dep_sec FROM (
    SELECT service_date, block, dep_sec, dep_sec AS src_dep FROM ds
    UNION ALL SELECT t.service_date, t.block, t.dep_sec, n.dep_sec FROM trips t JOIN trips n
      ON n.service_date = t.service_date AND n.block = t.block AND n.loop_no = t.loop_no
      AND n.trip_seq = t.trip_seq + 1 AND n.route = t.route
  ) d
  JOIN seen s ON s.service_date = d.service_date AND s.block = d.block AND s.dep_key = d.src_dep
),
sv AS (
  SELECT d.*, w.obs_dep,
         CASE WHEN w.obs_dep IS NOT NULL THEN 'served' WHEN l.dep_sec IS NOT NULL THEN 'not_served' ELSE 'unknown' END
           AS served
  FROM ds d
  LEFT JOIN dwell w ON w.service_date = d.service_date AND w.block = d.block AND w.dep_key = d.src_dep
   AND w.position = d.src_pos
  LEFT JOIN loop_seen l ON l.service_date = d.service_date AND l.block = d.block AND l.dep_sec = d.dep_sec
),
a0 AS (SELECT tap_id, CAST(NULL AS INTEGER) AS astop, CAST(NULL AS INTEGER) AS am FROM br),
w_shuttle AS (
  SELECT tap_id, stop_id FROM (
    SELECT r.tap_id, t.stop_id, ROW_NUMBER() OVER (PARTITION BY r.tap_id ORDER BY t.position, t.stop_id) AS rn
    FROM br r JOIN dst t ON t.service_date = r.service_date AND t.block = r.block AND t.dep_sec = r.dep_sec
    WHERE r.route = 45 AND t.stop_role = 'der'
  ) z WHERE rn = 1
),
{_apply_alight('a1', 'a0', 'w_shuttle', '6')},
nxt AS (
  SELECT tap_id AS next_tap_id, card_id, service_date, tap_seq, service_sec, 'metro' AS kind, tx, ty FROM metro
  UNION ALL
  SELECT tap_id, card_id, service_date, tap_seq, service_sec, 'bus', board_x, board_y FROM br
  WHERE board_stop IS NOT NULL
),
pairs AS (
  SELECT r.tap_id, n.next_tap_id, n.kind, n.service_sec AS t2, n.tx, n.ty
  FROM br r JOIN nxt n ON n.card_id = r.card_id AND n.service_date = r.service_date AND n.tap_seq = r.tap_seq + 1
  WHERE r.board_stop IS NOT NULL
),
next_c AS (
  SELECT r.tap_id, p.kind, v.stop_id, v.loop_position, v.direction, v.x, v.y,
         (v.x - p.tx) * (v.x - p.tx) + (v.y - p.ty) * (v.y - p.ty) AS d2
  FROM br r JOIN a1 USING (tap_id) JOIN pairs p USING (tap_id)
  JOIN sv v ON v.service_date = r.service_date AND v.block = r.block AND v.dep_sec = r.dep_sec
  WHERE a1.am IS NULL AND r.board_stop IS NOT NULL AND v.loop_position > r.board_position
    AND (v.x - p.tx) * (v.x - p.tx) + (v.y - p.ty) * (v.y - p.ty) < 250000
    AND CASE WHEN v.served = 'served' THEN
               CASE WHEN p.kind = 'metro' THEN p.t2 > v.obs_dep - 600 ELSE p.t2 > v.obs_dep END
             WHEN v.served = 'unknown' THEN
               CASE WHEN p.kind = 'metro' THEN p.t2 > v.stop_sec - 600 ELSE p.t2 > v.stop_sec - 500 END
             ELSE false END
),
{_choose('w_next', 'SELECT * FROM next_c')},
{_apply_alight('a2', 'a1', 'w_next', "CASE WHEN w.kind = 'metro' THEN 1 ELSE 2 END")},
lastr AS (
  SELECT card_id, service_date, tap_id, board_stop FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.card_id, r.service_date ORDER BY r.tap_seq DESC, r.tap_id DESC) AS rn
    FROM br r JOIN a2 USING (tap_id) WHERE r.tap_seq > 1 AND a2.astop IS NULL
  ) z WHERE rn = 1 AND board_stop IS NOT NULL
),
home AS (
  SELECT l.tap_id, f.board_x AS tx, f.board_y AS ty
  FROM lastr l JOIN br f ON f.card_id = l.card_id AND f.service_date = l.service_date AND f.tap_seq = 1
  WHERE f.board_stop IS NOT NULL
),
home_c AS (
  SELECT r.tap_id, 'home' AS kind, v.stop_id, v.loop_position, v.direction, v.x, v.y,
         (v.x - h.tx) * (v.x - h.tx) + (v.y - h.ty) * (v.y - h.ty) AS d2
  FROM br r JOIN a2 USING (tap_id) JOIN home h USING (tap_id)
  JOIN sv v ON v.service_date = r.service_date AND v.block = r.block AND v.dep_sec = r.dep_sec
  WHERE a2.am IS NULL AND r.board_stop IS NOT NULL AND v.loop_position > r.board_position
    AND (v.x - h.tx) * (v.x - h.tx) + (v.y - h.ty) * (v.y - h.ty) < 250000
),
{_choose('w_home', 'SELECT * FROM home_c')},
{_apply_alight('a3', 'a2', 'w_home', '3')},
{_rejects('a4', 'a3')},
hv AS (
  SELECT r.card_id, r.board_stop, r.direction, r.service_date AS h_date, r.service_sec AS h_sec, r.route AS h_route,
         r.declared_route AS h_declared, a4.astop AS stop_id
  FROM br r JOIN a4 USING (tap_id)
  WHERE a4.am IS NOT NULL AND a4.am NOT IN (0, 5) AND a4.astop IS NOT NULL
),
hvotes AS (
  SELECT r.tap_id, v.stop_id, count(*) AS votes
  FROM br r JOIN a4 USING (tap_id)
  JOIN hv v ON v.card_id = r.card_id AND v.board_stop = r.board_stop AND v.direction = r.direction
  WHERE a4.am IS NULL AND r.board_stop IS NOT NULL
    AND v.h_date BETWEEN r.service_date - 21 AND r.service_date - 1 AND abs(v.h_sec - r.service_sec) <= 600
    AND coalesce(v.h_route = r.route OR v.h_route = r.declared_route OR v.h_declared = r.route, false)
  GROUP BY r.tap_id, v.stop_id
),
hdown AS (
  SELECT DISTINCT r.tap_id, v.stop_id FROM br r
  JOIN sv v ON v.service_date = r.service_date AND v.block = r.block AND v.dep_sec = r.dep_sec
  WHERE v.loop_position > r.board_position
),
w_habit AS (
  SELECT tap_id, stop_id FROM (
    SELECT h.*, ROW_NUMBER() OVER (PARTITION BY h.tap_id ORDER BY h.votes DESC, h.stop_id) AS rn
    FROM hvotes h JOIN hdown USING (tap_id, stop_id)
  ) z WHERE rn = 1
),
{_apply_alight('a5', 'a4', 'w_habit', '5')},
{_rejects('a6', 'a5')}
"""

INFER_ALIGHTINGS_SQL = f"""
WITH {ALIGHTING_CTES}
SELECT tap_id, astop AS alight_stop, am AS alight_method FROM a6
"""


# Finished rides: trip, boarding, alighting, riders and the time-of-day band of the tap.
FINISHED_CTES = f"""
{ALIGHTING_CTES},
fin AS (
  SELECT r.tap_id, r.service_date, r.service_sec, d.riders, m.match_code, m.route, m.block, m.dep_sec,
         b.stop AS board_stop, b.method AS board_method, a.astop AS alight_stop, a.am AS alight_method,
         CASE WHEN r.service_sec BETWEEN 14400 AND 21599 THEN 'MA' WHEN r.service_sec BETWEEN 21600 AND 32399 THEN 'AM'
              WHEN r.service_sec BETWEEN 32400 AND 55799 THEN 'HP' WHEN r.service_sec BETWEEN 55800 AND 66599 THEN 'PM'
              WHEN r.service_sec > 66599 THEN 'SO' ELSE '' END AS period
  FROM rides r JOIN matched m USING (tap_id) JOIN ({DEDUPE_TAPS_SQL}) d USING (tap_id) JOIN s9 b USING (tap_id)
  JOIN a6 a USING (tap_id)
)
"""

STOP_BOARDINGS_BY_PERIOD_SQL = f"""
WITH {FINISHED_CTES}
SELECT service_date, route, board_stop, period, count(*) AS rides, sum(riders) AS riders
FROM fin WHERE board_stop IS NOT NULL GROUP BY ALL
"""

STOP_TO_STOP_FLOWS_SQL = f"""
WITH {FINISHED_CTES}
SELECT service_date, route, board_stop, alight_stop, count(*) AS rides, sum(riders) AS riders
FROM fin WHERE board_stop IS NOT NULL AND alight_method IS NOT NULL AND alight_method <> 0 GROUP BY ALL
"""

TRIP_RIDERSHIP_SQL = f"""
WITH {FINISHED_CTES}
SELECT service_date, block, dep_sec, min(route) AS route, count(*) AS rides, sum(riders) AS riders,
       count(board_stop) AS boarded_located, count(*) FILTER (WHERE alight_method BETWEEN 1 AND 6) AS alighted_located
FROM fin WHERE dep_sec IS NOT NULL GROUP BY service_date, block, dep_sec
"""

RULE_YIELD_SQL = f"""
WITH {FINISHED_CTES},
st AS (
  SELECT service_date, riders, 'trip' AS stage, match_code AS method FROM fin
  UNION ALL SELECT service_date, riders, 'boarding', CAST(board_method AS VARCHAR) FROM fin
  UNION ALL SELECT service_date, riders, 'alighting', CAST(alight_method AS VARCHAR) FROM fin
)
SELECT service_date, stage, method, count(*) AS rides, sum(riders) AS riders FROM st GROUP BY ALL
"""


def _board_rule(winners: str, extra: str = "") -> str:
    return f"""
WITH {BOARDING_CTES}
SELECT tap_id, stop_id AS board_stop, position AS board_position, x AS board_x, y AS board_y,
       method AS board_method{extra}
FROM {winners}
"""


def _alight_rule(select: str) -> str:
    return f"""
WITH {ALIGHTING_CTES}
{select}
"""


BOARD_RULE_SQL = {
    "board_shuttle": _board_rule("w1"),
    "board_observed_clock": _board_rule("w2"),
    "board_observed_service": _board_rule("w3"),
    "board_nearest_scheduled": _board_rule("w4"),
    "board_before_departure": _board_rule("w5"),
    "board_block_schedule": _board_rule("w6"),
    "board_from_history": _board_rule("w7", ", votes"),
    "board_chain_observed": _board_rule("w8"),
    "board_chain_scheduled": _board_rule("w9"),
}

_SAME = "p.astop = b.board_stop"
_SHORT = "(sx.x - b.board_x) * (sx.x - b.board_x) + (sx.y - b.board_y) * (sx.y - b.board_y) < 90000"
_STOP_XY = """LEFT JOIN (SELECT service_date, stop_id, arg_min(x, (x, y)) AS x, arg_min(y, (x, y)) AS y FROM stops_day
           GROUP BY ALL) sx ON sx.service_date = b.service_date AND sx.stop_id = p.astop"""

ALIGHT_RULE_SQL = {
    "alight_shuttle": _alight_rule("SELECT tap_id, stop_id AS alight_stop, 6 AS alight_method FROM w_shuttle"),
    "alight_before_metro": _alight_rule(
        "SELECT tap_id, stop_id AS alight_stop, 1 AS alight_method FROM w_next WHERE kind = 'metro'"
    ),
    "alight_before_bus": _alight_rule(
        "SELECT tap_id, stop_id AS alight_stop, 2 AS alight_method FROM w_next WHERE kind = 'bus'"
    ),
    "alight_return_home": _alight_rule("SELECT tap_id, stop_id AS alight_stop, 3 AS alight_method FROM w_home"),
    "alight_from_history": _alight_rule(
        "SELECT h.tap_id, h.stop_id AS alight_stop, 5 AS alight_method, v.votes FROM w_habit h "
        "JOIN hvotes v USING (tap_id, stop_id)"
    ),
    "choose_alighting": _alight_rule("SELECT tap_id, stop_id AS alight_stop, loop_position FROM w_next"),
    "next_tap_pairs": _alight_rule(
        "SELECT tap_id, next_tap_id, kind AS next_kind, t2 AS next_sec, tx AS target_x, ty AS target_y FROM pairs"
    ),
    "reject_same_stop": _alight_rule(
        f"SELECT p.tap_id, CASE WHEN {_SAME} THEN NULL ELSE p.astop END AS alight_stop, "
        f"CASE WHEN {_SAME} THEN 0 ELSE p.am END AS alight_method FROM a3 p JOIN br b USING (tap_id)"
    ),
    "reject_short_ride": _alight_rule(
        f"SELECT p.tap_id, CASE WHEN {_SHORT} THEN NULL ELSE p.astop END AS alight_stop, "
        f"CASE WHEN {_SHORT} THEN 0 ELSE p.am END AS alight_method FROM a3 p JOIN br b USING (tap_id) {_STOP_XY}"
    ),
    "last_first_pairs": _alight_rule(
        """SELECT l.tap_id, f.tap_id AS first_tap_id, f.board_stop AS target_stop, f.board_x AS target_x,
       f.board_y AS target_y
FROM (
  SELECT card_id, service_date, tap_id, board_stop FROM (
    SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.card_id, r.service_date ORDER BY r.tap_seq DESC, r.tap_id DESC) AS rn
    FROM br r WHERE r.tap_seq > 1
  ) z WHERE rn = 1 AND board_stop IS NOT NULL
) l JOIN br f ON f.card_id = l.card_id AND f.service_date = l.service_date AND f.tap_seq = 1
WHERE f.board_stop IS NOT NULL"""
    ),
    "downstream_stops": _alight_rule(
        "SELECT service_date, block, dep_sec, stop_id, loop_position, direction, stop_sec, x, y, own_trip FROM ds"
    ),
    "served_stops": _alight_rule("SELECT service_date, block, dep_sec, loop_position, obs_dep, served FROM sv"),
    "dated_stop_times": _alight_rule(
        "SELECT service_date, schedule_id, service_type, route, block, dep_sec, stop_id, position, stop_sec, run_sec, "
        "stop_role, direction, x, y FROM dst"
    ),
}


SOURCE_COMPLETENESS_SQL = f"""
WITH rng AS (
  SELECT min({_sd('dthr_operation')}) AS a, max({_sd('dthr_operation')}) AS b FROM card_taps
  WHERE dthr_operation IS NOT NULL
),
days AS (SELECT CAST(g AS DATE) AS d FROM rng, generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY) x(g)),
feeds AS (SELECT unnest(['cash', 'card', 'dispatch', 'observed_trips', 'observed_stops']) AS feed),
counted AS (
  SELECT {_sd('ts')} AS service_date, 'cash' AS feed FROM cash_transactions
  UNION ALL SELECT {_sd('dthr_operation')}, 'card' FROM card_taps
  UNION ALL SELECT {_ymd('sar_date')}, 'dispatch' FROM bus_dispatch
  UNION ALL SELECT {_ymd('sdap_date')}, 'observed_trips' FROM observed_trips
  UNION ALL SELECT {_ymd('sdap_date')}, 'observed_stops' FROM observed_stop_events
),
c AS (SELECT service_date, feed, count(*) AS n FROM counted GROUP BY ALL),
g AS (
  SELECT d AS service_date, f.feed, coalesce(c.n, 0) AS row_count
  FROM days CROSS JOIN feeds f LEFT JOIN c ON c.service_date = d AND c.feed = f.feed
)
SELECT service_date, feed, row_count, bool_and(row_count > 0) OVER (PARTITION BY service_date) AS complete FROM g
"""



FARE_CATEGORIES_SQL = f"""
SELECT tap_id, product_code, CASE WHEN lower(trim(product_code)) = 'compt' THEN 'Comptants' ELSE 'Autres' END AS category
FROM ({_CARD_ONLY_DEDUPED}) d WHERE network = 33
"""



TERMINAL_HANDOFFS_SQL = _alight_rule(
    """SELECT a.service_date, a.block, a.dep_sec, l.stop_id AS last_stop, l.position AS last_position,
       b.dep_sec AS next_dep_sec, f.stop_id AS next_first_stop, f.position AS next_position, f.x AS next_x,
       f.y AS next_y
FROM trips a
JOIN trips b ON b.service_date = a.service_date AND b.schedule_id = a.schedule_id AND b.day_type = a.day_type
 AND b.block = a.block AND b.route = a.route AND b.trip_seq = a.trip_seq + 1
JOIN dst l ON l.service_date = a.service_date AND l.block = a.block AND l.dep_sec = a.dep_sec AND l.stop_role = 'der'
JOIN dst f ON f.service_date = b.service_date AND f.block = b.block AND f.dep_sec = b.dep_sec AND f.stop_role = 'pre'"""
)

SCAN_SERVICE_DAYS_SQL = f"""
WITH rng AS (
  SELECT min({_sd('dthr_operation')}) AS a, max({_sd('dthr_operation')}) AS b FROM card_taps
  WHERE dthr_operation IS NOT NULL
)
SELECT c.* EXCLUDE (dthr_reception), {_sd('c.dthr_operation')} AS service_date
FROM card_taps c, rng
WHERE c.dthr_operation >= CAST(rng.a AS TIMESTAMP) + INTERVAL 4 HOUR
  AND c.dthr_operation < CAST(rng.b + 1 AS TIMESTAMP) + INTERVAL 4 HOUR
"""

ORACLE_SQL = {
    "service_day_clock": SERVICE_DAY_CLOCK_SQL,
    "clean_card_taps": CLEAN_CARD_TAPS_SQL,
    "tap_keys": TAP_KEYS_SQL,
    "cash_ridership": CASH_RIDERSHIP_SQL,
    "cash_taps": CASH_TAPS_SQL,
    "union_taps": UNION_TAPS_SQL,
    "dedupe_taps": DEDUPE_TAPS_SQL,
    "tap_sequence": TAP_SEQUENCE_SQL,
    "bus_sequence": BUS_SEQUENCE_SQL,
    "link_journeys": LINK_JOURNEYS_SQL,
    "journeys_per_route_day": JOURNEYS_PER_ROUTE_DAY_SQL,
    "transfer_flows": TRANSFER_FLOWS_SQL,
    "vehicle_tap_gaps": VEHICLE_TAP_GAPS_SQL,
    "boarding_chains": BOARDING_CHAINS_SQL,
    "late_tap_arrivals": LATE_TAP_ARRIVALS_SQL,
    "tap_validation": TAP_VALIDATION_SQL,
    "dispatch_intervals": DISPATCH_INTERVALS_SQL,
    "dispatch_occurrences": DISPATCH_OCCURRENCES_SQL,
    "observed_trip_times": OBSERVED_TRIP_TIMES_SQL,
    "observed_stop_times": OBSERVED_STOP_TIMES_SQL,
    "calendar_spine": CALENDAR_SPINE_SQL,
    "match_trips": MATCH_TRIPS_SQL,
    "service_calendar": SERVICE_CALENDAR_SQL,
    "dated_scheduled_trips": DATED_SCHEDULED_TRIPS_SQL,
    "block_spans": BLOCK_SPANS_SQL,
    "operated_trips": OPERATED_TRIPS_SQL,
    "attach_observed_times": ATTACH_OBSERVED_TIMES_SQL,
    "assign_buses": ASSIGN_BUSES_SQL,
    "active_stops": ACTIVE_STOPS_SQL,
    "loop_trips": LOOP_TRIPS_SQL,
    "bus_rides": BUS_RIDES_SQL,
    "time_period_bands": TIME_PERIOD_BANDS_SQL,
    "metro_taps": METRO_TAPS_SQL,
    "infer_boardings": INFER_BOARDINGS_SQL,
    "infer_alightings": INFER_ALIGHTINGS_SQL,
    "stop_boardings_by_period": STOP_BOARDINGS_BY_PERIOD_SQL,
    "stop_to_stop_flows": STOP_TO_STOP_FLOWS_SQL,
    "trip_ridership": TRIP_RIDERSHIP_SQL,
    "rule_yield": RULE_YIELD_SQL,
    **BOARD_RULE_SQL,
    **ALIGHT_RULE_SQL,
    "source_completeness": SOURCE_COMPLETENESS_SQL,
    "fare_categories": FARE_CATEGORIES_SQL,
    "terminal_handoffs": TERMINAL_HANDOFFS_SQL,
    "scan_service_days": SCAN_SERVICE_DAYS_SQL,
}

# Statements over the whole pipeline; they take about a minute each on the larger samples.
PIPELINE_SQL = (
    "match_trips", "infer_boardings", "infer_alightings", "stop_boardings_by_period", "stop_to_stop_flows",
    "trip_ridership", "rule_yield", "terminal_handoffs", *BOARD_RULE_SQL, *ALIGHT_RULE_SQL,
)
