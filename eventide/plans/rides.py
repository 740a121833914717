"""Jobs over taxi ride events (and fares where a job pairs the two)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import bucket_start
from eventide.operators import rides as ops
from eventide.operators import shifts
from eventide.operators.asof import asof_previous_dropoff, session_pairs
from eventide.operators.dedup import current_fares
from eventide.operators.dispatch import nearest_free_taxi as nearest_free
from eventide.operators.iterate import countdown
from eventide.operators.lateness import out_of_order_rows, with_prior_max
from eventide.plans._sql import (AREA_STARTS, CURRENT_FARES, FIRST_EVENT, FIRST_RIDE_ORDER, ONE_START,
                                 bucket)
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table, table_files
from eventide.streaming.pairing import read_pairs, run_pairing
from eventide.streaming.tables import run_first_arrivals

MINUTE_US = 60 * 1_000_000


def _rides(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "taxi_rides")


def _fares(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "taxi_fares")


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """START events only, every column unchanged (pushed down to the scan)."""
    return ops.starts(_rides(spark, base_dir))


def rides_in_area(spark, base_dir):
    return ops.rides_in_area(_rides(spark, base_dir))


def grid_cell_density(spark, base_dir):
    return ops.grid_cell_density(_rides(spark, base_dir))


def route_cell_traffic(spark, base_dir):
    return ops.route_cell_traffic(_rides(spark, base_dir))


def rides_near_point(spark, base_dir):
    return ops.rides_near_point(_rides(spark, base_dir))


def ride_direction_histogram(spark, base_dir):
    return ops.ride_direction_histogram(_rides(spark, base_dir))


def pickup_cell_hourly(spark, base_dir):
    return ops.pickup_cell_hourly(_rides(spark, base_dir))


def taxi_ride_counts(spark, base_dir):
    return ops.taxi_ride_counts(_rides(spark, base_dir))


def offset_tumbling_window(spark, base_dir):
    return ops.offset_tumbling_window(_rides(spark, base_dir))


def long_ride_alerts(spark, base_dir):
    return ops.long_ride_alerts(_rides(spark, base_dir))


def ride_duration_by_hour(spark, base_dir):
    return ops.ride_duration_by_hour(_rides(spark, base_dir))


def approx_ride_duration_quantiles(spark, base_dir):
    return ops.approx_duration_quantiles(_rides(spark, base_dir))


def fleet_peak_load(spark, base_dir):
    """The most rides under way at one instant of each hour."""
    return ops.fleet_peak_load(_rides(spark, base_dir))


def ride_status_table(spark, base_dir):
    return ops.ride_status(_rides(spark, base_dir))


def ride_fare_reconciliation(spark, base_dir):
    return ops.ride_fare_reconciliation(_rides(spark, base_dir), _fares(spark, base_dir))


def ride_fare_enrichment(spark, base_dir):
    """Pair the streams of rides and fares; return the table of pairs."""
    out = work_dir(spark, "ride-fares")
    run_pairing(*(stream_table(spark, table_files(base_dir, n), n) for n in ("taxi_rides", "taxi_fares")),
                out, f"{out}/checkpoint")
    return read_pairs(spark, out)


def event_time_order(spark, base_dir):
    return ops.event_time_order(_rides(spark, base_dir))


def dedup_first_per_key(spark, base_dir):
    """Write each event's first arrival from a stream of events; return the table."""
    out = work_dir(spark, "first-events")
    run_first_arrivals(stream_table(spark, table_files(base_dir, "taxi_rides"), "taxi_rides"),
                       ["ride_id", "is_start"], f"{out}/events", f"{out}/progress")
    return spark.read.parquet(f"{out}/events").select(*ops.RIDE_COLUMNS)


def merge_streams(spark, base_dir):
    return ops.merge_streams(_rides(spark, base_dir), _fares(spark, base_dir))


def ingest_lag_audit(spark, base_dir):
    return ops.ingest_lag_audit(_rides(spark, base_dir))


def session_window_agg(spark, base_dir):
    return ops.session_window_agg(_rides(spark, base_dir))


def ride_event_validation(spark, base_dir):
    """Write clean events to one table and failures with their reasons to another;
    return the failures."""
    out = work_dir(spark, "validated-rides")
    ops.write_validated(_rides(spark, base_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def iterate_until(spark, base_dir):
    """Countdown of each ride's passenger count by a recursive query."""
    return countdown(ops.passenger_countdown(_rides(spark, base_dir)))


def out_of_order_audit(spark, base_dir, tolerance_s: int = 60):
    rides = _rides(spark, base_dir)
    order = [F.col("arrival_ts"), F.col("ride_id"), (~F.col("is_start")).cast("int")]
    late = out_of_order_rows(rides, order, "event_time", tolerance_s * 1_000_000, ops.RIDE_COLUMNS)
    return late.select("ride_id", "is_start", "event_time", "arrival_ts",
                       F.col("max_prior").alias("max_prior_time"),
                       (F.col("_behind_us") / 1_000_000.0).alias("lag_seconds"))


def strict_on_time_counts(spark, base_dir, delay_s: int = 60):
    """Started rides per taxi and minute, dropping each START at or behind the
    watermark ``M - delay - 1 microsecond`` at its arrival."""
    rides = _rides(spark, base_dir)
    s = ops.one_start_per_ride(rides, ["taxi_id", "event_time"])
    m = with_prior_max(s, [F.col("arrival_ts"), F.col("ride_id")], "event_time", bounds_from=rides)
    wm = F.unix_micros("max_prior") - F.lit(delay_s * 1_000_000 + 1)
    kept = m.filter(F.col("max_prior").isNull() | (F.unix_micros("event_time") > wm))
    end = F.timestamp_micros(F.unix_micros(bucket_start("event_time", MINUTE_US)) + MINUTE_US)
    return (kept.groupBy("taxi_id", end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("ride_count"))
            .select("taxi_id", "window_end",
                    (F.unix_millis("window_end") - 1).alias("window_last_ms"), "ride_count"))


def asof_enrichment_join(spark, base_dir):
    fares = current_fares(_fares(spark, base_dir), ["taxi_id", "start_time"])
    ends = ops.first_arrival(_rides(spark, base_dir).filter(~F.col("is_start")), ["ride_id"],
                             columns=["taxi_id", "event_time", "start_lon", "start_lat",
                                      "end_lon", "end_lat"])
    return asof_previous_dropoff(fares, ends)


def session_window_join(spark, base_dir, gap_minutes: int = 30):
    rides = ops.one_start_per_ride(_rides(spark, base_dir), ["taxi_id", "event_time"]).select(
        "taxi_id", F.col("ride_id").alias("id"), F.col("event_time").alias("t"))
    fares = current_fares(_fares(spark, base_dir), ["taxi_id", "start_time"]).select(
        "taxi_id", F.col("ride_id").alias("id"), F.col("start_time").alias("t"))
    raw = _rides(spark, base_dir).filter(F.col("is_start")).select(F.col("event_time").alias("t"))
    pairs = session_pairs(rides, fares, "taxi_id", gap_minutes, bounds_from=raw)
    return pairs.select("taxi_id", "session_start", F.col("left_id").alias("start_ride_id"),
                        F.col("right_id").alias("fare_ride_id"))


def driver_shift_report(spark, base_dir):
    """Rides and earnings of each working shift of each driver."""
    return shifts.driver_shifts(_rides(spark, base_dir), _fares(spark, base_dir))


def shared_taxi_groups(spark, base_dir):
    """Per day, the groups of drivers linked by shared taxis."""
    return shifts.shared_taxi_groups(_rides(spark, base_dir))


def nearest_free_taxi(spark, base_dir):
    """For each pickup, the nearest taxi that stood free, and its distance."""
    return nearest_free(_rides(spark, base_dir))


FILTER_ROWS_SQL = "SELECT * FROM taxi_rides WHERE is_start"

RIDES_IN_AREA_SQL = f"""WITH {AREA_STARTS}
SELECT ride_id, taxi_id, event_time AS start_time, start_lon, start_lat, end_lon, end_lat FROM area"""

_GRID = f"""WITH {AREA_STARTS},
g AS (SELECT *, CAST(floor((74.05 - abs(CAST(start_lon AS DOUBLE))) / 0.0014) AS INT) AS x,
                CAST(floor((41 - CAST(start_lat AS DOUBLE)) / 0.00125) AS INT) AS y FROM area)"""

GRID_CELL_DENSITY_SQL = _GRID + """
SELECT x + 250 * y AS cell_id, count(*) AS ride_count,
       CAST(-(74.05 - 0.0014 * x - 0.0007) AS DOUBLE) AS center_lon,
       CAST(41 - 0.00125 * y - 0.000625 AS DOUBLE) AS center_lat
FROM g GROUP BY x, y"""

PICKUP_CELL_HOURLY_SQL = _GRID + """
SELECT x + 250 * y AS cell_id, date_trunc('hour', event_time) AS hour_start, count(*) AS ride_count,
       coalesce(sum(passenger_cnt), 0) AS passenger_sum
FROM g GROUP BY 1, 2"""

RIDES_NEAR_POINT_SQL = f"""WITH {FIRST_EVENT},
p AS (SELECT ride_id, is_start, event_time,
             CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
             CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ev),
d AS (SELECT ride_id, is_start, event_time,
             110.25 * sqrt(pow(40.758 - lat, 2) + pow((-73.9855 - lon) * cos(radians(lat)), 2))
               AS distance_km FROM p)
SELECT * FROM d WHERE distance_km <= 1.0"""

RIDE_DIRECTION_HISTOGRAM_SQL = f"""WITH {AREA_STARTS},
h AS (SELECT degrees(atan2(-(CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)),
                           (CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE))
                             * cos(radians(CAST(start_lat AS DOUBLE))))) AS a
      FROM area WHERE NOT (start_lon = end_lon AND start_lat = end_lat)),
s AS (SELECT least(CAST(floor((((a % 360) + 360) % 360) / 45) AS INT), 7) AS sector FROM h)
SELECT sector, sector * 45 AS sector_start_deg, count(*) AS ride_count FROM s GROUP BY sector"""

TAXI_RIDE_COUNTS_SQL = f"""WITH {ONE_START}
SELECT taxi_id, {bucket('event_time', 20_000_000)} + INTERVAL 20 SECOND AS window_end,
       count(*) AS ride_count
FROM st GROUP BY 1, 2"""

OFFSET_TUMBLING_WINDOW_SQL = f"""WITH {ONE_START},
b AS (SELECT *, CAST(make_timestamp(((epoch_us(event_time) - 900000000) // 3600000000) * 3600000000
                               + 900000000) AS TIMESTAMPTZ) AS ws FROM st)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS ride_count,
       sum(passenger_cnt) AS passenger_sum
FROM b GROUP BY ws"""

_TIMES = """
t AS (SELECT ride_id, max(CASE WHEN is_start THEN event_time END) AS start_time,
             max(CASE WHEN NOT is_start THEN event_time END) AS end_time,
             bool_or(is_start) AS has_start
      FROM taxi_rides GROUP BY ride_id)"""

LONG_RIDE_ALERTS_SQL = f"""WITH {_TIMES}
SELECT ride_id, start_time, end_time FROM t
WHERE has_start AND (end_time IS NULL OR epoch_us(end_time) - epoch_us(start_time) > 7200000000)"""

_DUR = f"""WITH {_TIMES},
d AS (SELECT start_time, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes
      FROM t WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time)"""

RIDE_DURATION_BY_HOUR_SQL = _DUR + """
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS ride_count,
       avg(minutes) AS mean_minutes, max(minutes) AS max_minutes FROM d GROUP BY 1"""

RIDE_FARE_RECONCILIATION_SQL = """WITH
s AS (SELECT ride_id, min(driver_id) AS driver_id FROM taxi_rides WHERE is_start GROUP BY 1),
f AS (SELECT ride_id, driver_id FROM taxi_fares
      QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrival_ts DESC, driver_id DESC) = 1)
SELECT s.ride_id, 'no_fare' AS issue, s.driver_id FROM s ANTI JOIN f USING (ride_id)
UNION ALL
SELECT f.ride_id, 'no_ride', f.driver_id FROM f ANTI JOIN s USING (ride_id)"""

RIDE_FARE_ENRICHMENT_SQL = f"""WITH {ONE_START}, {CURRENT_FARES}
SELECT st.ride_id, st.taxi_id, st.driver_id, st.event_time AS start_time, st.start_lon,
       st.start_lat, st.end_lon, st.end_lat, st.passenger_cnt, cur.payment_type, cur.tip,
       cur.tolls, cur.total_fare
FROM st JOIN cur USING (ride_id)"""

EVENT_TIME_ORDER_SQL = f"""WITH {FIRST_EVENT}
SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY event_time, is_start DESC, ride_id)
         AS seq, ride_id, is_start, event_time FROM ev"""

DEDUP_FIRST_PER_KEY_SQL = f"""WITH {FIRST_EVENT} SELECT * FROM ev"""

MERGE_STREAMS_SQL = """
SELECT CASE WHEN is_start THEN 'ride_start' ELSE 'ride_end' END AS source, ride_id, taxi_id,
       driver_id, event_time, arrival_ts, CAST(NULL AS FLOAT) AS amount FROM taxi_rides
UNION ALL
SELECT 'fare', ride_id, taxi_id, driver_id, start_time, arrival_ts, total_fare FROM taxi_fares"""

INGEST_LAG_AUDIT_SQL = """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS event_count,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_time) > 5000000) AS lagging_count,
       max(epoch_us(arrival_ts) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM taxi_rides GROUP BY 1"""

SESSION_WINDOW_AGG_SQL = f"""WITH {ONE_START},
g AS (SELECT taxi_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL
                    OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS new_session
      FROM st WINDOW w AS (PARTITION BY taxi_id ORDER BY event_time, ride_id)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY taxi_id ORDER BY event_time
                                       ROWS UNBOUNDED PRECEDING) AS sno FROM g)
SELECT taxi_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS ride_count FROM n GROUP BY taxi_id, sno"""

RIDE_EVENT_VALIDATION_SQL = """WITH
r AS (SELECT *, row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrival_ts) AS k
      FROM taxi_rides),
ls AS (SELECT ride_id, max(event_time) AS latest_start FROM taxi_rides WHERE is_start GROUP BY 1)
SELECT ride_id, is_start, arrival_ts, 'null_point' AS reason FROM r
WHERE start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
UNION ALL
SELECT ride_id, is_start, arrival_ts, 'zero_point' FROM r
WHERE (start_lon = 0 AND start_lat = 0) OR (end_lon = 0 AND end_lat = 0)
UNION ALL
SELECT ride_id, is_start, arrival_ts, 'no_passengers' FROM r
WHERE passenger_cnt IS NULL OR passenger_cnt = 0
UNION ALL
SELECT r.ride_id, r.is_start, r.arrival_ts, 'end_before_start' FROM r JOIN ls USING (ride_id)
WHERE NOT r.is_start AND r.event_time < ls.latest_start
UNION ALL
SELECT ride_id, is_start, arrival_ts, 'repeat' FROM r WHERE k > 1"""

ITERATE_UNTIL_SQL = f"""WITH {ONE_START}
SELECT ride_id, CAST(passenger_cnt AS INT) AS start_value,
       CASE WHEN passenger_cnt >= 1 THEN 0 ELSE passenger_cnt - 1 END AS final_value,
       CASE WHEN passenger_cnt >= 1 THEN passenger_cnt ELSE 1 END AS steps
FROM st WHERE passenger_cnt IS NOT NULL"""

OUT_OF_ORDER_AUDIT_SQL = """WITH
o AS (SELECT *, max(event_time) OVER (ORDER BY arrival_ts, ride_id, NOT is_start
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m_incl,
             dense_rank() OVER (ORDER BY arrival_ts, ride_id, NOT is_start) AS pos
      FROM taxi_rides),
g AS (SELECT pos, max(m_incl) AS m FROM o GROUP BY pos),
p AS (SELECT pos, max(m) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_prior_time FROM g)
SELECT ride_id, is_start, event_time, arrival_ts, max_prior_time,
       (epoch_us(max_prior_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM o JOIN p USING (pos)
WHERE epoch_us(event_time) < epoch_us(max_prior_time) - 60000000"""

STRICT_ON_TIME_COUNTS_SQL = f"""WITH {ONE_START},
m AS (SELECT *, max(event_time) OVER (ORDER BY arrival_ts, ride_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp
      FROM st),
k AS (SELECT * FROM m WHERE mp IS NULL OR epoch_us(event_time) > epoch_us(mp) - 60000001)
SELECT taxi_id, {bucket('event_time', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       epoch_ms({bucket('event_time', 60_000_000)} + INTERVAL 1 MINUTE) - 1 AS window_last_ms,
       count(*) AS ride_count
FROM k GROUP BY 1, 2, 3"""

ASOF_ENRICHMENT_JOIN_SQL = f"""WITH {CURRENT_FARES},
e AS (SELECT * FROM taxi_rides WHERE NOT is_start
      QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY """ + FIRST_RIDE_ORDER + """) = 1),
c AS (SELECT cur.ride_id, cur.taxi_id, cur.start_time, e.ride_id AS prev_ride_id,
             e.event_time AS prev_end_time, e.end_lon AS prev_end_lon, e.end_lat AS prev_end_lat,
             row_number() OVER (PARTITION BY cur.ride_id ORDER BY e.event_time DESC, e.ride_id DESC) AS k
      FROM cur LEFT JOIN e ON e.taxi_id = cur.taxi_id AND e.event_time <= cur.start_time
                            AND e.ride_id <> cur.ride_id)
SELECT ride_id, taxi_id, start_time, prev_ride_id, prev_end_time, prev_end_lon, prev_end_lat,
       (epoch_us(start_time) - epoch_us(prev_end_time)) / 60000000.0 AS idle_minutes
FROM c WHERE k = 1"""

SESSION_WINDOW_JOIN_SQL = f"""WITH {ONE_START}, {CURRENT_FARES},
u AS (SELECT taxi_id, ride_id AS id, event_time AS t, 0 AS side FROM st
      UNION ALL SELECT taxi_id, ride_id, start_time, 1 FROM cur),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL
                       OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000 THEN 1 ELSE 0 END AS ns
      FROM u WINDOW w AS (PARTITION BY taxi_id ORDER BY t, side, id)),
n AS (SELECT *, sum(ns) OVER (PARTITION BY taxi_id ORDER BY t, side, id ROWS UNBOUNDED PRECEDING)
               AS sno FROM g),
b AS (SELECT taxi_id, sno, min(t) AS session_start FROM n GROUP BY 1, 2)
SELECT l.taxi_id, b.session_start, l.id AS start_ride_id, r.id AS fare_ride_id
FROM n l JOIN n r ON l.taxi_id = r.taxi_id AND l.sno = r.sno AND l.side = 0 AND r.side = 1
JOIN b ON b.taxi_id = l.taxi_id AND b.sno = l.sno"""

FLEET_PEAK_LOAD_SQL = """
WITH e AS (SELECT * FROM taxi_rides QUALIFY row_number() OVER (
               PARTITION BY ride_id, is_start ORDER BY arrival_ts, event_time) = 1),
r AS (SELECT s.event_time AS b, e2.event_time AS e FROM e s JOIN e e2 USING (ride_id)
      WHERE s.is_start AND NOT e2.is_start AND s.event_time < e2.event_time),
h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', b), e, INTERVAL 1 HOUR)) AS t FROM r),
m AS (SELECT t FROM h UNION SELECT b FROM r),
n AS (SELECT t, (SELECT count(*) FROM r WHERE b <= m.t AND e > m.t) AS n FROM m)
SELECT date_trunc('hour', t) AS hour_start, max(n) AS peak_rides, arg_min(t, (-n, t)) AS peak_at
FROM n GROUP BY 1 HAVING max(n) > 0"""

DRIVER_SHIFT_REPORT_SQL = """
WITH s AS (SELECT ride_id, driver_id, event_time AS s FROM taxi_rides WHERE is_start QUALIFY row_number() OVER (
               PARTITION BY ride_id ORDER BY arrival_ts, event_time, driver_id) = 1),
e AS (SELECT ride_id, event_time AS e FROM taxi_rides WHERE NOT is_start QUALIFY row_number() OVER (
          PARTITION BY ride_id ORDER BY arrival_ts, event_time, driver_id) = 1),
f AS (SELECT ride_id, CAST(round(CAST(total_fare AS DOUBLE), 2) AS DECIMAL(12,2)) AS fare FROM taxi_fares
      QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrival_ts DESC, total_fare DESC) = 1),
t AS (SELECT s.*, greatest(s, coalesce(e, s)) AS e, fare FROM s LEFT JOIN e USING (ride_id) LEFT JOIN f USING (ride_id)),
o AS (SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s, ride_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTES AS open_until FROM t),
n AS (SELECT *, count(*) FILTER (WHERE open_until IS NULL OR s > open_until)
                OVER (PARTITION BY driver_id ORDER BY s, ride_id ROWS UNBOUNDED PRECEDING) AS shift FROM o)
SELECT driver_id, min(s) AS shift_start, max(e) AS shift_end, count(*) AS ride_count,
       CAST(coalesce(sum(fare), 0) AS DECIMAL(16,2)) AS earnings FROM n GROUP BY driver_id, shift"""

SHARED_TAXI_GROUPS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT CAST(event_time AS DATE) AS day, taxi_id, driver_id FROM taxi_rides),
l AS (SELECT DISTINCT a.day, a.driver_id AS a, b.driver_id AS b FROM u a JOIN u b USING (day, taxi_id)),
r AS (SELECT * FROM l UNION SELECT r.day, r.a, l.b FROM r JOIN l ON r.day = l.day AND r.b = l.a)
SELECT day, a AS driver_id, min(b) AS group_id, count(DISTINCT b) AS group_size FROM r GROUP BY day, a"""

NEAREST_FREE_TAXI_SQL = """
WITH ev AS (SELECT * FROM taxi_rides QUALIFY row_number() OVER (PARTITION BY ride_id, is_start
                ORDER BY arrival_ts, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id) = 1),
n AS (SELECT *, lead(event_time) OVER (PARTITION BY taxi_id ORDER BY event_time, is_start, ride_id) AS next_time FROM ev),
p AS (SELECT s.ride_id, n.taxi_id, 110.25 * sqrt(pow(CAST(n.end_lat AS DOUBLE) - s.start_lat, 2)
                 + pow((CAST(n.end_lon AS DOUBLE) - s.start_lon) * cos(radians(CAST(s.start_lat AS DOUBLE))), 2)) AS km
      FROM ev s JOIN n ON NOT n.is_start AND n.event_time <= s.event_time AND n.event_time >= s.event_time - INTERVAL 30 MINUTES
                      AND (n.next_time IS NULL OR n.next_time > s.event_time)
      WHERE s.is_start),
b AS (SELECT * FROM p WHERE km <= 3 QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY km, taxi_id) = 1)
SELECT ride_id, event_time AS pickup_time, b.taxi_id AS free_taxi_id, km AS distance_km
FROM ev LEFT JOIN b USING (ride_id) WHERE is_start"""
