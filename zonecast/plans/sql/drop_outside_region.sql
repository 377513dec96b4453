-- Reference cleaning chain in DuckDB SQL over the booking_requests view.
WITH dedup AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, number ORDER BY seq DESC) AS rn
    FROM booking_requests) WHERE rn = 1
), parsed AS (
  SELECT seq,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim(number, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(number, ' ') AS BIGINT)
         WHEN regexp_full_match(trim(number, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(trim(number, ' ') AS DOUBLE) = floor(TRY_CAST(trim(number, ' ') AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(trim(number, ' ') AS DOUBLE) AS BIGINT) END AS number,
    pick_lat, pick_lng, drop_lat, drop_lng
  FROM dedup
), complete AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL AND number IS NOT NULL
    AND pick_lat IS NOT NULL AND pick_lng IS NOT NULL AND drop_lat IS NOT NULL AND drop_lng IS NOT NULL
    AND NOT isnan(pick_lat) AND NOT isnan(pick_lng) AND NOT isnan(drop_lat) AND NOT isnan(drop_lng)
), feat AS (
  SELECT *, hour(ts) AS hour, minute(ts) AS mins, day(ts) AS day, month(ts) AS month, year(ts) AS year,
         isodow(ts) - 1 AS dayofweek, CAST(epoch(ts) AS BIGINT) AS booking_timestamp
  FROM complete
), gaps AS (
  SELECT *,
    CAST(floor((booking_timestamp - lag(booking_timestamp, 1, 0) OVER (PARTITION BY number ORDER BY ts, seq)) / 3600.0) AS BIGINT) AS booking_time_diff_hr,
    CAST(floor((booking_timestamp - lag(booking_timestamp, 1, 0) OVER (PARTITION BY number ORDER BY ts, seq)) / 60.0) AS BIGINT) AS booking_time_diff_min,
    count(*) OVER (PARTITION BY number, pick_lat, pick_lng) AS pickup_repeats
  FROM feat
), rebooked AS (
  SELECT * FROM gaps WHERE NOT (pickup_repeats > 1 AND booking_time_diff_hr <= 1)
), rapid AS (
  SELECT * FROM rebooked WHERE booking_time_diff_min >= 8
),
v0 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min,
    (pick_lat BETWEEN -90 AND 90) AND (drop_lat BETWEEN -90 AND 90) AS ok,
    atan2(sin((drop_lng - pick_lng) * 0.017453292519943295), cos((drop_lng - pick_lng) * 0.017453292519943295)) AS L,
    sin(atan(0.9966471893352525 * tan(pick_lat * 0.017453292519943295))) AS su1, cos(atan(0.9966471893352525 * tan(pick_lat * 0.017453292519943295))) AS cu1,
    sin(atan(0.9966471893352525 * tan(drop_lat * 0.017453292519943295))) AS su2, cos(atan(0.9966471893352525 * tan(drop_lat * 0.017453292519943295))) AS cu2
  FROM rapid
), vl0 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, L AS lam, CAST('inf' AS DOUBLE) AS step FROM v0
),
vg0a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl0
), vg0b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg0a
), vg0c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg0b
), vg0 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg0c
),
vl1 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg0
),
vg1a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl1
), vg1b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg1a
), vg1c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg1b
), vg1 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg1c
),
vl2 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg1
),
vg2a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl2
), vg2b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg2a
), vg2c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg2b
), vg2 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg2c
),
vl3 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg2
),
vg3a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl3
), vg3b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg3a
), vg3c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg3b
), vg3 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg3c
),
vl4 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg3
),
vg4a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl4
), vg4b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg4a
), vg4c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg4b
), vg4 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg4c
),
vl5 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg4
),
vg5a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl5
), vg5b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg5a
), vg5c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg5b
), vg5 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg5c
),
vl6 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg5
),
vg6a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl6
), vg6b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg6a
), vg6c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg6b
), vg6 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg6c
),
vl7 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg6
),
vg7a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl7
), vg7b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg7a
), vg7c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg7b
), vg7 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg7c
),
vl8 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg7
),
vg8a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl8
), vg8b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg8a
), vg8c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg8b
), vg8 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg8c
),
vl9 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg8
),
vg9a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl9
), vg9b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg9a
), vg9c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg9b
), vg9 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg9c
),
vl10 AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, (L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) AS lam, abs((L + (1 - (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a)))) * 0.0033528106647474805 * sa * (sigma + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * ss * (c2sm + (0.00020955066654671753 * c2a * (4 + 0.0033528106647474805 * (4 - 3 * c2a))) * cs * (-1 + 2 * c2sm * c2sm)))) - lam) AS step FROM vg9
),
vg10a AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, L, su1, cu1, su2, cu2, lam, step,
    sqrt(pow(cu2 * sin(lam), 2) + pow(cu1 * su2 - su1 * cu2 * cos(lam), 2)) AS ss,
    su1 * su2 + cu1 * cu2 * cos(lam) AS cs, cu1 * cu2 * sin(lam) AS num
  FROM vl10
), vg10b AS (
  SELECT *, atan2(ss, cs) AS sigma, CASE WHEN ss = 0 THEN 0.0 ELSE num / ss END AS sa FROM vg10a
), vg10c AS (
  SELECT *, 1.0 - sa * sa AS c2a FROM vg10b
), vg10 AS (
  SELECT *, CASE WHEN c2a = 0 THEN 0.0 ELSE cs - 2 * su1 * su2 / c2a END AS c2sm FROM vg10c
),
vab AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, ok, step, ss, cs, sigma, c2sm, (1 + (c2a * 0.006739496742276434) / 16384 * (4096 + (c2a * 0.006739496742276434) * (-768 + (c2a * 0.006739496742276434) * (320 - 175 * (c2a * 0.006739496742276434))))) AS bigA, ((c2a * 0.006739496742276434) / 1024 * (256 + (c2a * 0.006739496742276434) * (-128 + (c2a * 0.006739496742276434) * (74 - 47 * (c2a * 0.006739496742276434))))) AS bigB FROM vg10
), vm AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min,
    CASE WHEN NOT ok THEN NULL WHEN ss = 0 THEN 0.0 WHEN step < 1e-12 THEN
      6356752.314245179 * bigA * (sigma - bigB * ss * (c2sm + bigB / 4 * (cs * (-1 + 2 * c2sm * c2sm) - bigB / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm))))
    END AS metres
  FROM vab
), vkm AS (
  SELECT seq, ts, number, pick_lat, pick_lng, drop_lat, drop_lng, hour, mins, day, month, year, dayofweek, booking_timestamp, booking_time_diff_hr, booking_time_diff_min, round_even(metres / 1609.344 * 1.60934, 2) AS geodesic_distance FROM vm
),
short_ok AS (
  SELECT * FROM vkm WHERE geodesic_distance > 0.05
), country_ok AS (
  SELECT * FROM short_ok
  WHERE pick_lat > 6.2325274 AND pick_lat < 35.6745457 AND pick_lng > 68.1113787 AND pick_lng < 97.395561
    AND drop_lat > 6.2325274 AND drop_lat < 35.6745457 AND drop_lng > 68.1113787 AND drop_lng < 97.395561
), clean AS (
  SELECT * FROM country_ok
  WHERE NOT ((pick_lat <= 11.5945587 OR pick_lat >= 18.4767308 OR pick_lng <= 74.0543908 OR pick_lng >= 78.588083
           OR drop_lat <= 11.5945587 OR drop_lat >= 18.4767308 OR drop_lng <= 74.0543908 OR drop_lng >= 78.588083)
          AND geodesic_distance > 500)
)
SELECT seq, number, ts, pick_lat, pick_lng, booking_time_diff_hr, booking_time_diff_min, drop_lat, drop_lng, geodesic_distance FROM country_ok
