"""Jobs over taxi fares: hourly tips and winners, earnings, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import fares as ops
from eventide.operators.dedup import current_fares
from eventide.plans._sql import CURRENT_FARES, cents
from eventide.session import work_dir
from eventide.sources.tables import read_table


def _fares(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_fares")


def hourly_tips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tip total and fare count per driver and event-time hour."""
    return ops.hourly_tips(_fares(spark, base_dir))


def hourly_top_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: the driver with the largest tip total in each hour, written as a table.

    ``streaming.tables.run_hourly_winners`` keeps the same table from a stream."""
    table = work_dir(spark, "hourly-winners")
    ops.top_driver_per_hour(ops.hourly_tips(_fares(spark, base_dir))).write.parquet(table)
    return spark.read.parquet(table)


def running_top_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    fares = _fares(spark, base_dir)
    return ops.running_top_driver(ops.hourly_tips(fares), bounds_from=fares)


def project_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.format_tip_lines(ops.hourly_tips(_fares(spark, base_dir)))


def driver_daily_earnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.driver_daily_earnings(_fares(spark, base_dir))


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.window_reduce(_fares(spark, base_dir))


def running_keyed_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.running_keyed_aggregate(_fares(spark, base_dir))


def window_trimmed_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.window_trimmed_aggregate(_fares(spark, base_dir))


def count_window_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.count_window_agg(_fares(spark, base_dir))


def current_fare_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_fares(_fares(spark, base_dir))


_TIPS = f"""WITH {CURRENT_FARES},
tips AS (SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
                CAST(sum({cents('coalesce(tip, 0)')}) AS DECIMAL(14,2)) AS total_tips,
                count(*) AS fare_count
         FROM cur GROUP BY 1, 2)"""

HOURLY_TIPS_SQL = _TIPS + "\nSELECT window_end, driver_id, total_tips, fare_count FROM tips"

HOURLY_TOP_DRIVER_SQL = _TIPS + """
SELECT window_end, driver_id, total_tips FROM tips
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY total_tips DESC, driver_id) = 1"""

RUNNING_TOP_DRIVER_SQL = _TIPS + """,
run AS (SELECT window_end, driver_id, total_tips,
               max(total_tips) OVER (PARTITION BY window_end ORDER BY driver_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_tips
        FROM tips)
SELECT r.window_end, r.driver_id,
       (SELECT min(t.driver_id) FROM tips t WHERE t.window_end = r.window_end
          AND t.driver_id <= r.driver_id AND t.total_tips = r.best_tips) AS best_driver_id,
       r.best_tips
FROM run r"""

PROJECT_FORMAT_SQL = _TIPS + """
SELECT window_end, driver_id,
       'time: ' || strftime(window_end, '%a %b %d %H:%M:%S UTC %Y') || ', driverId: ' ||
       CAST(driver_id AS VARCHAR) || ', sumOfTips: ' || CAST(total_tips AS VARCHAR) AS line
FROM tips"""

DRIVER_DAILY_EARNINGS_SQL = f"""WITH {CURRENT_FARES}
SELECT driver_id, CAST(start_time AS DATE) AS day, count(*) AS fare_count,
       CAST(sum({cents('total_fare')}) AS DECIMAL(16,2)) AS total_fare_sum,
       CAST(sum({cents('coalesce(tip, 0)')}) AS DECIMAL(16,2)) AS tip_sum,
       CAST(sum({cents('tolls')}) AS DECIMAL(16,2)) AS toll_sum
FROM cur GROUP BY 1, 2"""

WINDOW_REDUCE_SQL = f"""WITH {CURRENT_FARES}
SELECT driver_id, date_trunc('day', start_time) AS window_start, min(total_fare) AS min_fare,
       max(total_fare) AS max_fare, count(*) AS fare_count
FROM cur GROUP BY 1, 2"""

RUNNING_KEYED_AGGREGATE_SQL = f"""WITH {CURRENT_FARES}
SELECT ride_id, driver_id,
       CAST(sum({cents('coalesce(tip, 0)')}) OVER w AS DECIMAL(16,2)) AS running_tips,
       count(*) OVER w AS running_count
FROM cur
WINDOW w AS (PARTITION BY driver_id ORDER BY start_time, ride_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

WINDOW_TRIMMED_AGGREGATE_SQL = f"""WITH {CURRENT_FARES},
r AS (SELECT driver_id, date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
             {cents('coalesce(tip, 0)')} AS t,
             row_number() OVER (PARTITION BY driver_id, date_trunc('hour', start_time)
                                ORDER BY start_time DESC, ride_id DESC) AS k
      FROM cur)
SELECT driver_id, window_end, count(*) AS kept_count, CAST(sum(t) AS DECIMAL(14,2)) AS kept_tips
FROM r WHERE k <= 3 GROUP BY 1, 2"""

COUNT_WINDOW_AGG_SQL = f"""WITH {CURRENT_FARES},
r AS (SELECT driver_id, start_time, {cents('coalesce(tip, 0)')} AS t,
             (row_number() OVER (PARTITION BY driver_id ORDER BY start_time, ride_id) - 1) // 5 + 1
               AS group_no
      FROM cur)
SELECT driver_id, group_no, min(start_time) AS first_start, max(start_time) AS last_start,
       CAST(sum(t) AS DECIMAL(14,2)) AS group_tips
FROM r GROUP BY 1, 2 HAVING count(*) = 5"""
