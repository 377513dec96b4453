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
)
SELECT seq, number, ts, booking_timestamp, booking_time_diff_hr, booking_time_diff_min FROM gaps
