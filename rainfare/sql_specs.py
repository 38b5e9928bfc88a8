"""Reference SQL implementations that the tests use to verify query results.

Each ``<query>.sql`` is stored next to its query's module and runs on DuckDB with the input tables
as views. It expresses the same logic as the Spark code, favoring clarity over scalability, and
may use the common table expressions below.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

SHARED_CTES = r"""
WITH kept AS (
    SELECT DISTINCT * FROM trips
    WHERE trip_distance > 0 AND fare_amount > 0
      AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
),
clean AS (
    SELECT * REPLACE (
        coalesce(vendorid, 0) AS vendorid,
        if(NOT isnan(passenger_count), passenger_count, 0) AS passenger_count,
        if(NOT isnan(total_amount), total_amount, 0) AS total_amount)
    FROM kept
),
graded_weather AS (
    SELECT *, CASE WHEN precip <= 0.1 THEN 'LOW' WHEN precip <= 0.5 THEN 'MEDIUM'
                   WHEN precip IS NOT NULL THEN 'HIGH' END AS severity
    FROM weather_days
),
facts AS (
    SELECT clean.*,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day_of_week,
           tpep_pickup_datetime::DATE AS pickup_date,
           borough AS pickup_borough, temp_max, temp_min, precip, severity
    FROM clean
    LEFT JOIN zones ON locationid = pulocationid
    LEFT JOIN graded_weather ON weather_date = tpep_pickup_datetime::DATE
),
city_days AS (
    SELECT pickup_date, temp_max, temp_min, precip, severity,
           count(*) AS trip_count, sum(total_amount) AS revenue
    FROM facts WHERE pickup_date IS NOT NULL GROUP BY ALL
),
mart AS (
    SELECT pickup_date::TIMESTAMP AS pickup_date, pickup_borough,
           sum(total_amount) AS total_revenue, precip AS avg_precip,
           coalesce(severity, 'LOW') AS precipitation_severity
    FROM facts GROUP BY ALL
),
zone_lines AS (
    SELECT line_id, edition_date, fields.id <> '' AS well_formed,
           try_cast(trim(fields.id, '"') AS BIGINT) AS locationid,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [fields.b, fields.n, fields.s]] AS texts,
           texts[1] AS borough, texts[2] AS zone_name, texts[3] AS service_zone
    FROM (
        SELECT *, regexp_extract(
            line_text, '^(\d{1,18}|"\d{1,18}")' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
            ['id', 'b', 'n', 's']) AS fields
        FROM zone_csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')
),
weather_lists AS (
    SELECT doc_id, site_id, fetched_at, document,
           json_extract(document, '$.daily.time[*]') AS times,
           json_extract(document, '$.daily.temperature_2m_max[*]') AS highs,
           json_extract(document, '$.daily.temperature_2m_min[*]') AS lows,
           json_extract(document, '$.daily.precipitation_sum[*]') AS rains,
           coalesce(greatest(len(times), len(highs), len(lows), len(rains)), 0) AS entry_count
    FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_text END AS document
          FROM weather_docs)
),
weather_entries AS (
    SELECT doc_id, entry_no::INT AS entry_no, site_id, fetched_at, t ->> '$' AS date_text,
           CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d-\d\d *')
                THEN try_cast(date_text AS DATE) END AS weather_date,
           h::DOUBLE AS temp_max, l::DOUBLE AS temp_min, r::DOUBLE AS precip
    FROM (
        SELECT doc_id, site_id, fetched_at, unnest(range(1, entry_count + 1)) AS entry_no,
               unnest(times) AS t, unnest(highs) AS h, unnest(lows) AS l, unnest(rains) AS r
        FROM weather_lists
        WHERE list_has_all(['VARCHAR', 'NULL'], [json_type(e) FOR e IN times])
          AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'],
                           [json_type(e) FOR e IN highs || lows || rains])
          AND list_has_all(['ARRAY', 'NULL'], json_type(document, [
              '$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
              '$.daily.precipitation_sum'])))
),
upload_values AS (
    SELECT record_id, batch_id, received_at, column_name, trim(raw, ' ') AS text,
           CASE WHEN coalesce(text, '') IN ('', 'NaN') THEN 'missing'
                WHEN CASE WHEN column_name LIKE '%id' THEN regexp_full_match(text, '-?\d{1,18}')
                          WHEN column_name LIKE '%datetime'
                          THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                               AND len(text) = 19
                          ELSE regexp_full_match(text, '-?\d{1,18}(\.\d+)?') END THEN 'valid'
                ELSE 'invalid' END AS state
    FROM (SELECT DISTINCT * FROM trip_uploads)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
        pulocationid, fare_amount, total_amount))
)
"""


def load_specs(folder: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load each ``.sql`` file under ``folder`` with the shared CTEs, keyed by query name."""
    return {
        path.stem: f"{SHARED_CTES}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(folder.rglob("*.sql"))
    }
