WITH maps AS (
    SELECT event_id, record ->> 'eventName' AS event_name,
           unnest(['request', 'response', 'service', 'federation']) AS map_name,
           unnest(json_extract(record, ['$.requestParameters', '$.responseElements', '$.serviceEventDetails',
                                        '$.userIdentity.webIdFederationData.attributes'])) AS entries
    FROM {{delivered_records}}
)
SELECT event_id, event_name, map_name, unnest(json_keys(entries)) AS entry_key,
       unnest(json_extract_string(entries, '$.*')) AS entry_value
FROM maps
