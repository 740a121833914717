"""Jobs over the ad logs: impressions, feedback and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import ads as ops
from eventide.operators import click_model
from eventide.plans._sql import FIRST_FEEDBACK_ORDER, FIRST_IMPRESSION_ORDER
from eventide.session import work_dir
from eventide.sources import adlog
from eventide.sources.tables import read_table

SECOND_US = 1_000_000


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def impression_feedback_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.impression_feedback(_t(spark, base_dir, "ad_impressions"),
                                   _t(spark, base_dir, "ad_feedback"))


def clicked_impressions(spark, base_dir):
    return ops.clicked_impressions(_t(spark, base_dir, "ad_impressions"),
                                   _t(spark, base_dir, "ad_feedback"), _t(spark, base_dir, "ad_clicks"))


def unclicked_impressions(spark, base_dir):
    return ops.unclicked_impressions(_t(spark, base_dir, "ad_impressions"),
                                     _t(spark, base_dir, "ad_feedback"), _t(spark, base_dir, "ad_clicks"))


def ad_log_join(spark, base_dir, out_dir: str | None = None):
    """Whole job: join, flag clicks, write the clicked and unclicked logs as
    two headed comma-separated logs, and return both logs read back."""
    rows = ops.ad_log(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_feedback"),
                      _t(spark, base_dir, "ad_clicks"))
    out = out_dir or work_dir(spark, "ad-logs")
    adlog.write_split_logs(rows, out)
    return adlog.read_split_logs(spark, out)


def dedup_window_priority(spark, base_dir):
    """The joined ad log, flagged by keeping per key and second the clicked
    row when there is one, else the plain joined row."""
    return ops.ad_log_by_priority(_t(spark, base_dir, "ad_impressions"),
                                  _t(spark, base_dir, "ad_feedback"), _t(spark, base_dir, "ad_clicks"))


def tumbling_window_join(spark, base_dir):
    return ops.impression_click_window_join(_t(spark, base_dir, "ad_impressions"),
                                            _t(spark, base_dir, "ad_clicks"), SECOND_US)


def sliding_window_join(spark, base_dir):
    return ops.impression_click_window_join(_t(spark, base_dir, "ad_impressions"),
                                            _t(spark, base_dir, "ad_clicks"), 2 * SECOND_US, SECOND_US)


def interval_join(spark, base_dir):
    return ops.click_attribution(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_clicks"))


def campaign_hourly_ctr(spark, base_dir):
    return ops.campaign_hourly_ctr(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_clicks"))


def approx_campaign_unique_users(spark, base_dir):
    return ops.approx_campaign_unique_users(_t(spark, base_dir, "ad_impressions"))


def zone_click_rates(spark, base_dir):
    return ops.zone_click_rates(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_feedback"),
                                _t(spark, base_dir, "ad_clicks"))


def frequency_capped_impressions(spark, base_dir):
    """Impressions that count when a user sees a campaign once in 24 hours at most."""
    return ops.frequency_capped(_t(spark, base_dir, "ad_impressions"))


def campaign_reach_curve(spark, base_dir):
    """Users reached and impressions clicked after every 50th impression of a campaign."""
    return ops.campaign_reach_curve(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_clicks"))


def multi_touch_attribution(spark, base_dir):
    """Each campaign's credit for clicks that followed its impressions within a week."""
    return ops.touch_credit(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_clicks"))


def click_prediction(spark, base_dir):
    """Learn click probabilities from the ad log and predict those of its newest week.

    The joined log and the learned weights are written as tables."""
    out = work_dir(spark, "click-model")
    ops.ad_log(_t(spark, base_dir, "ad_impressions"), _t(spark, base_dir, "ad_feedback"),
               _t(spark, base_dir, "ad_clicks")).write.parquet(f"{out}/log")
    log = spark.read.parquet(f"{out}/log")
    newest = log.ts_us >= (click_model.newest_days(log) or 0)
    weights = click_model.click_weights(log.where(~newest))
    if weights is None:  # nothing to learn from
        return log.where("false").selectExpr("ts_us", "random_id", "clicked", "0D AS click_probability")
    weights.write.parquet(f"{out}/weights")
    return click_model.click_probabilities(log.where(newest), spark.read.parquet(f"{out}/weights"))


_JOINED = """
i AS (SELECT DISTINCT ON (ts_us, random_id) * FROM ad_impressions
      ORDER BY ts_us, random_id, """ + FIRST_IMPRESSION_ORDER + """),
f AS (SELECT DISTINCT ON (ts_us, random_id) * FROM ad_feedback
      ORDER BY ts_us, random_id, """ + FIRST_FEEDBACK_ORDER + """),
c AS (SELECT DISTINCT ts_us, random_id FROM ad_clicks),
j AS (SELECT i.ts_us, i.random_id, i.user_id, i.campaign_id, i.group_id, i.ad_id,
             f.url_hash, f.domain_hash, f.zone_id, f.feedtag FROM i JOIN f USING (ts_us, random_id)),
l AS (SELECT j.*, c.ts_us IS NOT NULL AS clicked FROM j LEFT JOIN c USING (ts_us, random_id))"""

IMPRESSION_FEEDBACK_JOIN_SQL = f"WITH {_JOINED} SELECT * FROM j"
AD_LOG_JOIN_SQL = f"WITH {_JOINED} SELECT * FROM l"
DEDUP_WINDOW_PRIORITY_SQL = AD_LOG_JOIN_SQL
CLICKED_IMPRESSIONS_SQL = f"WITH {_JOINED} SELECT * FROM l WHERE clicked"
UNCLICKED_IMPRESSIONS_SQL = f"WITH {_JOINED} SELECT * FROM l WHERE NOT clicked"
ZONE_CLICK_RATES_SQL = f"""WITH {_JOINED}
SELECT zone_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS click_rate FROM l GROUP BY zone_id"""

CAMPAIGN_HOURLY_CTR_SQL = f"""WITH {_JOINED},
x AS (SELECT i.campaign_id, CAST(make_timestamp((i.ts_us // 3600000000) * 3600000000) AS TIMESTAMPTZ) AS hour_start,
             c.ts_us IS NOT NULL AS clicked FROM i LEFT JOIN c USING (ts_us, random_id))
SELECT campaign_id, hour_start, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr FROM x GROUP BY 1, 2"""

TUMBLING_WINDOW_JOIN_SQL = """
SELECT CAST(make_timestamp((i.ts_us // 1000000) * 1000000) AS TIMESTAMPTZ) AS window_start, i.random_id,
       i.ts_us AS impression_ts_us, c.ts_us AS click_ts_us
FROM ad_impressions i JOIN ad_clicks c
  ON i.random_id = c.random_id AND i.ts_us // 1000000 = c.ts_us // 1000000"""

SLIDING_WINDOW_JOIN_SQL = """
WITH w AS (SELECT i.random_id, i.ts_us AS its, c.ts_us AS cts,
                  greatest(i.ts_us // 1000000, c.ts_us // 1000000) AS hi,
                  least(i.ts_us // 1000000, c.ts_us // 1000000) AS lo
           FROM ad_impressions i JOIN ad_clicks c
             ON i.random_id = c.random_id AND abs(i.ts_us // 1000000 - c.ts_us // 1000000) <= 1),
s AS (SELECT *, unnest(generate_series(hi - 1, lo)) AS s FROM w)
SELECT CAST(make_timestamp(s * 1000000) AS TIMESTAMPTZ) AS window_start, random_id, its AS impression_ts_us,
       cts AS click_ts_us FROM s"""

INTERVAL_JOIN_SQL = """
WITH i AS (SELECT DISTINCT ON (ts_us, random_id) * FROM ad_impressions
           ORDER BY ts_us, random_id, """ + FIRST_IMPRESSION_ORDER + """),
c AS (SELECT DISTINCT ts_us, random_id FROM ad_clicks)
SELECT i.ts_us AS impression_ts_us, i.random_id, c.ts_us AS click_ts_us,
       c.ts_us - i.ts_us AS delay_us, i.campaign_id
FROM i JOIN c ON i.random_id = c.random_id AND c.ts_us BETWEEN i.ts_us AND i.ts_us + 1000000"""

FREQUENCY_CAPPED_IMPRESSIONS_SQL = """
WITH RECURSIVE i AS (SELECT DISTINCT ON (ts_us, random_id) ts_us, random_id, user_id, campaign_id FROM ad_impressions
                     ORDER BY ts_us, random_id, """ + FIRST_IMPRESSION_ORDER + """),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY ts_us, random_id) AS place,
             count(*) OVER (PARTITION BY user_id, campaign_id ORDER BY ts_us
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000000 FOLLOWING) AS capped
      FROM i WHERE user_id IS NOT NULL),
c AS (SELECT * FROM n WHERE place = 1
      UNION ALL
      SELECT n.* FROM c JOIN n ON n.user_id = c.user_id AND n.campaign_id = c.campaign_id AND n.place = c.capped + 1)
SELECT ts_us, random_id, user_id, campaign_id, capped - place AS suppressed FROM c
UNION ALL SELECT *, 0 FROM i WHERE user_id IS NULL"""

CAMPAIGN_REACH_CURVE_SQL = """
WITH i AS (SELECT DISTINCT ON (ts_us, random_id) * FROM ad_impressions
           ORDER BY ts_us, random_id, """ + FIRST_IMPRESSION_ORDER + """),
c AS (SELECT DISTINCT ts_us, random_id FROM ad_clicks),
f AS (SELECT i.*, c.ts_us IS NOT NULL AS hit, user_id IS NOT NULL AND row_number() OVER (
          PARTITION BY campaign_id, user_id ORDER BY i.ts_us, i.random_id) = 1 AS fresh
      FROM i LEFT JOIN c USING (ts_us, random_id)),
r AS (SELECT campaign_id, ts_us, count(*) OVER w AS n, count(*) FILTER (WHERE fresh) OVER w AS users,
             count(*) FILTER (WHERE hit) OVER w AS clicked
      FROM f WINDOW w AS (PARTITION BY campaign_id ORDER BY ts_us, random_id ROWS UNBOUNDED PRECEDING))
SELECT campaign_id, n AS impressions, CAST(make_timestamp(ts_us) AS TIMESTAMPTZ) AS reached_at, users, clicked
FROM r WHERE n % 50 = 0"""

MULTI_TOUCH_ATTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT ON (ts_us, random_id) * FROM ad_impressions
           ORDER BY ts_us, random_id, """ + FIRST_IMPRESSION_ORDER + """),
c AS (SELECT DISTINCT ts_us, random_id FROM ad_clicks),
f AS (SELECT i.*, c.ts_us IS NOT NULL AS hit FROM i LEFT JOIN c USING (ts_us, random_id)),
n AS (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY ts_us
                               RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS touches
      FROM f WHERE user_id IS NOT NULL),
s AS (SELECT campaign_id, hit, coalesce(sum(CASE WHEN hit THEN CAST(1 AS DOUBLE) / touches END) OVER (
                 PARTITION BY user_id ORDER BY ts_us RANGE BETWEEN CURRENT ROW AND 604800000000 FOLLOWING), 0) AS credit FROM n
      UNION ALL SELECT campaign_id, hit, CAST(hit AS DOUBLE) FROM f WHERE user_id IS NULL)
SELECT campaign_id, count(*) AS impressions, count(*) FILTER (WHERE hit) AS clicked, sum(credit) AS credit
FROM s GROUP BY campaign_id"""
