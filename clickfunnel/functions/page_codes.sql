-- Page codes of the rows of the relation site (day, guid, sec, tos, tor, path),
-- by the shop's URL rules, with the categories table as slug dictionary (DuckDB).
-- Ends with the relation site_events.
split_paths AS (
    SELECT *,
        CASE WHEN path IS NULL THEN NULL ELSE split_part(path, '?', 1) END AS real,
        CASE WHEN path IS NULL THEN NULL
             ELSE string_split(regexp_replace(split_part(path, '?', 1), '/+$', ''), '/') END AS seg,
        CASE WHEN path IS NULL OR strpos(path, '?') = 0 THEN NULL
             ELSE split_part(path, '?', 2) END AS q
    FROM site
),
with_tokens AS (
    SELECT *,
        CASE WHEN len(seg) >= 3 THEN string_split_regex(regexp_replace(seg[3], '[-.]+$', ''), '[-.]') END AS tok
    FROM split_paths
),
coded AS (
    SELECT w.day, w.guid, w.sec, w.tos, w.tor, w.path,
        CAST(CASE
            WHEN regexp_full_match(w.real, '/+') THEN 1
            WHEN len(w.seg) = 3 AND c2.category_id IS NOT NULL AND len(w.tok) >= 2
                 AND regexp_full_match(w.tok[len(w.tok) - 1], '[0-9]+')
                 AND TRY_CAST(w.tok[len(w.tok) - 1] AS DECIMAL(38, 0)) < 1000000
                THEN c2.category_id * 1000000 + TRY_CAST(w.tok[len(w.tok) - 1] AS BIGINT)
            WHEN len(w.seg) >= 2 AND w.seg[2] IN ('ha-noi', 'hai-phong', 'tp-ho-chi-minh') THEN 1
            WHEN len(w.seg) >= 2 AND w.seg[2] = 'tim-kiem.html' THEN 2
            WHEN len(w.seg) >= 4 AND w.seg[2] = 'danh-muc' AND c5.category_id IS NOT NULL
                THEN (c5.category_id + 1) * 1000000
            WHEN len(w.seg) >= 2 AND w.seg[2] = 'thanh-toan.html' AND w.q IS NOT NULL
                 AND regexp_matches(w.q, 'item_id=[0-9]{3}')
                THEN 10000000 + TRY_CAST(regexp_extract(w.q, 'item_id=([0-9]{3,6})', 1) AS BIGINT)
            ELSE 0 END AS INTEGER) AS code
    FROM with_tokens w
    LEFT JOIN categories c2 ON len(w.seg) >= 2 AND c2.slug = w.seg[2]
    LEFT JOIN categories c5 ON len(w.seg) >= 4 AND c5.slug = split_part(w.seg[4], '.', 1)
),
site_events AS (
    SELECT day, guid, sec, tos, tor, path, code FROM coded
)
