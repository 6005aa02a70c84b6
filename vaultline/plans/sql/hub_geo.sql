WITH
-- include: _feeds.sql
SELECT md5('Россия' || '||' || geo || '||' || geo) AS hub_geo_hk, 'Россия' AS country,
       geo AS region, geo AS city, min(load_ts) AS load_dts, 'cdl_ceh' AS record_source
FROM cleansed_shows GROUP BY geo
