-- Site page views, as rows for the page-code relation (DuckDB over
-- pageviews). The order time is epoch milliseconds, null read as 0.
site AS (
    SELECT log_date AS day, guid, CAST(NULL AS INTEGER) AS tos, CAST(NULL AS INTEGER) AS tor, path,
        COALESCE(milis, 0) AS sec
    FROM pageviews
    WHERE domain LIKE 'shop.example'
)
