"""SQL fragments shared by the reference queries (DuckDB dialect)."""

# Tie-breaks that make each pick deterministic: the whole row decides last.
LATEST_FARE_ORDER = ("arrival_ts DESC, tip DESC NULLS LAST, taxi_id DESC NULLS LAST, "
                     "driver_id DESC NULLS LAST, start_time DESC NULLS LAST, "
                     "payment_type DESC NULLS LAST, tolls DESC NULLS LAST, total_fare DESC NULLS LAST")
FIRST_RIDE_ORDER = ("arrival_ts, event_time NULLS FIRST, start_lon NULLS FIRST, start_lat NULLS FIRST, "
                    "end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, "
                    "taxi_id NULLS FIRST, driver_id NULLS FIRST")
FIRST_IMPRESSION_ORDER = "user_id NULLS FIRST, campaign_id, group_id, ad_id"
FIRST_FEEDBACK_ORDER = "url_hash, domain_hash, zone_id, feedtag"

# The current fare of each ride: latest arrival, ties to the larger tip.
CURRENT_FARES = """
cur AS (SELECT * FROM taxi_fares
        QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY """ + LATEST_FARE_ORDER + """) = 1)"""

# Exact cents of a float amount.
def cents(expr: str, precision: int = 12) -> str:
    return f"CAST(round(CAST({expr} AS DOUBLE), 2) AS DECIMAL({precision},2))"

# One START row per ride.
ONE_START = """
st AS (SELECT * FROM taxi_rides WHERE is_start
       QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY """ + FIRST_RIDE_ORDER + """) = 1)"""

# One row per ride event key, earliest arrival.
FIRST_EVENT = """
ev AS (SELECT * FROM taxi_rides
       QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY """ + FIRST_RIDE_ORDER + """) = 1)"""

IN_AREA = ("CAST({lon} AS DOUBLE) BETWEEN -74.05 AND -73.7 "
           "AND CAST({lat} AS DOUBLE) BETWEEN 40.5 AND 41.0")


def in_area(lon: str, lat: str) -> str:
    return IN_AREA.format(lon=lon, lat=lat)


AREA_STARTS = ONE_START + """,
area AS (SELECT * FROM st WHERE """ + in_area("start_lon", "start_lat") + " AND " + \
    in_area("end_lon", "end_lat") + ")"


def bucket(ts: str, size_us: int) -> str:
    """Epoch-aligned bucket start of a timestamp, as a UTC timestamp."""
    return f"CAST(make_timestamp((epoch_us({ts}) // {size_us}) * {size_us}) AS TIMESTAMPTZ)"


# Decoded click messages: JSON object, exact timestamp form, non-null page.
DECODED = r"""
raw AS (SELECT *, try(decode(value)) AS txt FROM click_messages),
parsed AS (SELECT *, CASE WHEN ltrim(txt) LIKE '{%' AND json_valid(txt)
                          THEN json_extract_string(txt, '$.timestamp') END AS ts_text,
                     CASE WHEN ltrim(txt) LIKE '{%' AND json_valid(txt)
                          AND json_type(txt, '$.page') = 'VARCHAR'
                          THEN json_extract_string(txt, '$.page') END AS page_text,
                     CASE WHEN ltrim(txt) LIKE '{%' AND json_valid(txt)
                          THEN json_type(txt, '$.timestamp') END AS ts_type
           FROM raw),
dec AS (SELECT topic_partition, msg_offset, broker_ts, value,
               CASE WHEN ts_type = 'VARCHAR'
                     AND regexp_full_match(ts_text, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}')
                    THEN CAST(try_strptime(ts_text, '%d-%m-%Y %H:%M:%S:%g') AS TIMESTAMPTZ) END AS event_time,
               page_text AS page
        FROM parsed),
events AS (SELECT topic_partition, msg_offset, broker_ts, event_time, page FROM dec
           WHERE event_time IS NOT NULL AND page IS NOT NULL)"""
