-- Dwell rows from raw lines: parse with reject reasons, lenient time, shop filter.
-- DuckDB over the tables dwell_lines; used to check the Spark operators with an
-- independent formulation. Ends with the relation site (day, guid, domain, path,
-- tos, tor, dt, sec).
parsed AS (
    SELECT
        substr(log_day, 1, 4) || '-' || substr(log_day, 5, 2) || '-' || substr(log_day, 7, 2) AS day,
        log_day,
        line,
        string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM dwell_lines
),
typed AS (
    SELECT
        day, log_day, line, f,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS tos,
        CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS tor
    FROM parsed
),
validated AS (
    SELECT *,
        CASE WHEN len(f) < 7 THEN 'too_few_fields'
             WHEN tos IS NULL OR tor IS NULL THEN 'bad_number'
             ELSE 'accepted' END AS reason
    FROM typed
),
dwell AS (
    SELECT day, f[1] AS guid, f[3] AS domain, f[4] AS path, tos, tor, f[7] AS dt
    FROM validated WHERE reason = 'accepted'
),
timed_parts AS (
    SELECT *, regexp_extract(dt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)',
                             ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM dwell
),
timed_numbers AS (
    SELECT * EXCLUDE (p), TRY_CAST(p.y AS HUGEINT) + (TRY_CAST(p.mo AS HUGEINT) + 11) // 12 - 1 AS y,
        (TRY_CAST(p.mo AS HUGEINT) + 11) % 12 + 1 AS mo, TRY_CAST(p.d AS HUGEINT) AS d,
        TRY_CAST(p.h AS HUGEINT) AS h, TRY_CAST(p.mi AS HUGEINT) AS mi, TRY_CAST(p.s AS HUGEINT) AS s
    FROM timed_parts
),
timed_seconds AS (
    -- The calendar repeats every 400 years, which have 146097 days; 2000 starts such a cycle.
    SELECT *, epoch(make_date((2000 + y % 400)::INTEGER, mo::INTEGER, 1))::HUGEINT
        + ((y // 400 - 5) * 146097 + d - 1) * 86400 + h * 3600 + mi * 60 + s AS seconds
    FROM timed_numbers
),
timed AS (
    SELECT day, guid, domain, path, tos, tor, dt,
        (CASE WHEN seconds * 1000 <= 9223372036854775807 THEN seconds ELSE 0 END)::BIGINT AS sec
    FROM timed_seconds
),
site AS (
    SELECT * FROM timed WHERE domain LIKE 'shop.example'
)
