WITH parsed AS (
    SELECT topic_partition, msg_offset, msg_key,
           CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS obj
    FROM topic_messages
),
tagged AS (
    SELECT *, obj IS NOT NULL AND list_contains(json_keys(obj), '_source') AS has_source FROM parsed
)
SELECT topic_partition, msg_offset,
       CASE WHEN obj IS NULL THEN 'corrupt'
            WHEN has_source THEN coalesce(obj ->> '_source', 'unknown') ELSE 'unknown' END AS source,
       CAST(CASE WHEN obj IS NULL THEN NULL
                 ELSE len(list_filter(json_keys(obj), lambda k: k <> '_source')) END AS INTEGER) AS field_count,
       coalesce(has_source AND (obj ->> '_source') = msg_key, false) AS key_matches
FROM tagged
