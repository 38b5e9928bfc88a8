-- The first fault of each weather document.
SELECT doc_id, site_id,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_type(document, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
            WHEN entry_count = 0 THEN 'empty'
            WHEN least(len(times), len(highs), len(lows), len(rains)) < entry_count THEN 'uneven'
            WHEN list_count(dates) < entry_count THEN 'bad_date'
            WHEN list_unique(dates) < entry_count THEN 'repeated_date'
            WHEN len([e FOR e IN highs || lows || rains
                      IF json_type(e) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) < 3 * entry_count
                 THEN 'missing_values'
            ELSE 'ok' END AS status,
       entry_count::INT AS entry_count
FROM (SELECT *, [CASE WHEN regexp_full_match(t ->> '$', ' *\d{4}-\d\d-\d\d *')
                      THEN try_cast(t ->> '$' AS DATE) END FOR t IN times] AS dates
      FROM weather_lists)
