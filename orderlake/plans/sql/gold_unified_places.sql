WITH gold AS (
    SELECT *, lower(regexp_replace(nfc_normalize(city_province), '^\s+|\s+$', '', 'g')) AS place FROM sales_windows
), pairs AS (SELECT place, region, city_province, SUM(total_items) AS items FROM gold GROUP BY ALL),
shown AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY place ORDER BY region = '', items DESC, region, city_province) AS n FROM pairs
)
SELECT window_start, window_end, s.region, s.city_province, SUM(total_sales), SUM(total_items)
FROM gold JOIN shown s ON s.place = gold.place AND s.n = 1
GROUP BY ALL
