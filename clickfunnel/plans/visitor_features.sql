-- The visitor feature table, written with journey positions and correlated
-- counts (DuckDB). Relies on the site_events relation; rows without a visitor
-- are left out.
ev AS (
    SELECT day, guid, sec, code, tos, tor,
        row_number() OVER (PARTITION BY day, guid ORDER BY sec, code) AS pos,
        CASE WHEN code > 1000 AND code <= 10000000 THEN (code - 1) // 1000000 END AS vcat,
        CASE WHEN code > 1000 AND code < 10000000 AND code % 1000000 <> 0 THEN code % 1000000 END AS vitem
    FROM site_events
    WHERE guid IS NOT NULL
),
buys AS (
    SELECT day, guid, pos, code - 10000000 AS item FROM ev WHERE code > 10000000
),
first_buy AS (
    SELECT day, guid, item, min(pos) AS first_pos FROM buys GROUP BY ALL
),
first_view AS (
    SELECT f.day, f.guid, f.item,
        (SELECT e.code // 1000000 FROM ev e
          WHERE e.day = f.day AND e.guid = f.guid AND e.code <= 10000000 AND e.code % 1000000 = f.item
          ORDER BY e.pos LIMIT 1) AS cat
    FROM first_buy f
),
prev_buy AS (
    SELECT f.day, f.guid, f.item,
        (SELECT max(b.pos) FROM buys b
          WHERE b.day = f.day AND b.guid = f.guid AND b.pos < f.first_pos) AS prev_pos
    FROM first_buy f
),
per_item AS (
    SELECT f.day, f.guid, f.item, f.first_pos, COALESCE(v.cat, -1) AS category,
        (SELECT count(*) FROM ev e WHERE e.day = f.day AND e.guid = f.guid AND e.code <= 10000000
            AND e.code % 1000000 = f.item AND e.pos < f.first_pos) AS views_before,
        (SELECT count(*) FROM ev e WHERE e.day = f.day AND e.guid = f.guid AND e.code <= 10000000
            AND e.code % 1000000 = f.item) AS views_total,
        (SELECT count(*) FROM ev e WHERE e.day = f.day AND e.guid = f.guid
            AND e.vcat = v.cat AND e.pos < f.first_pos) AS cat_before,
        (SELECT count(*) FROM ev e WHERE e.day = f.day AND e.guid = f.guid AND e.vcat = v.cat) AS cat_total,
        (SELECT count(*) FROM ev e WHERE e.day = f.day AND e.guid = f.guid AND e.vcat IS NOT NULL
            AND e.pos < f.first_pos AND e.pos > COALESCE(p.prev_pos, 0)) AS since
    FROM first_buy f
    JOIN first_view v USING (day, guid, item)
    JOIN prev_buy p USING (day, guid, item)
),
per_purchase AS (
    SELECT b.day, b.guid, b.pos AS seq, b.item, i.category, i.views_before, i.views_total,
        i.cat_before, i.cat_total, i.since
    FROM buys b JOIN per_item i USING (day, guid, item)
),
item_max AS (
    SELECT day, guid, max(n) AS m FROM (
        SELECT day, guid, vitem, count(*) AS n FROM ev WHERE vitem IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
),
cat_max AS (
    SELECT day, guid, max(n) AS m FROM (
        SELECT day, guid, vcat, count(*) AS n FROM ev WHERE vcat IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
),
visitor AS (
    SELECT day, guid, count(*) AS countView, max(tos) AS maxTos, CAST(avg(tos) AS DOUBLE) AS avgTos,
        max(tor) AS maxTor, CAST(avg(tor) AS DOUBLE) AS avgTor,
        list(code ORDER BY sec, code) AS idList,
        COALESCE(list(code - 10000000 ORDER BY sec, code) FILTER (WHERE code > 10000000), []) AS paidList,
        CAST(CASE WHEN bool_or(code > 10000000) THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM ev GROUP BY ALL
),
purchase_means AS (
    SELECT day, guid,
        avg(views_before) AS avgCountItemViewBeforePaid,
        avg(views_total) AS avgCountItemViewTotal,
        avg(cat_before) AS avgCountCatViewBeforePaid,
        avg(cat_total) AS avgCountCatViewTotal,
        avg(since) AS avgCountAllViewBeforePaid,
        list(views_total) AS totals,
        list(cat_total) AS cat_totals
    FROM per_purchase GROUP BY ALL
),
features AS (
    SELECT v.day, v.guid, v.countView, v.maxTos, v.avgTos, v.maxTor, v.avgTor, v.idList, v.paidList,
        v.label,
        CAST(COALESCE(p.avgCountItemViewBeforePaid, 0) AS DOUBLE) AS avgCountItemViewBeforePaid,
        CAST(COALESCE(p.avgCountItemViewTotal, 0) AS DOUBLE) AS avgCountItemViewTotal,
        CAST(COALESCE(p.avgCountCatViewBeforePaid, 0) AS DOUBLE) AS avgCountCatViewBeforePaid,
        CAST(COALESCE(p.avgCountCatViewTotal, 0) AS DOUBLE) AS avgCountCatViewTotal,
        CAST(COALESCE(p.avgCountAllViewBeforePaid, 0) AS DOUBLE) AS avgCountAllViewBeforePaid,
        CAST(COALESCE(im.m, 0) AS INTEGER) AS maxViewCount,
        CAST(COALESCE(cm.m, 0) AS INTEGER) AS maxCatCnt,
        COALESCE(list_contains(p.totals, COALESCE(im.m, 0)), false) AS isMaxView,
        COALESCE(list_contains(p.cat_totals, COALESCE(cm.m, 0)), false) AS isMaxCat
    FROM visitor v
    LEFT JOIN purchase_means p USING (day, guid)
    LEFT JOIN item_max im USING (day, guid)
    LEFT JOIN cat_max cm USING (day, guid)
)
