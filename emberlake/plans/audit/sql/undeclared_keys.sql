WITH records AS {{delivered_records}}, found AS (
    SELECT *, 'record' AS parent, unnest(list_distinct(json_keys(record))) AS json_key FROM records
    UNION ALL
    SELECT *, 'userIdentity', unnest(list_distinct(json_keys(record, 'userIdentity'))) FROM records
)
SELECT parent, json_key, count(*) AS record_count, count(DISTINCT file_path) AS file_count,
       min(delivered_ts) AS first_delivered
FROM found
WHERE CASE parent
    WHEN 'record' THEN json_key NOT IN (
        'additionalEventData', 'apiVersion', 'awsRegion', 'errorCode', 'errorMessage', 'eventID', 'eventName',
        'eventSource', 'eventTime', 'eventType', 'eventVersion', 'readOnly', 'recipientAccountId', 'requestID',
        'requestParameters', 'resources', 'responseElements', 'serviceEventDetails', 'sharedEventID',
        'sourceIPAddress', 'userAgent', 'userIdentity', 'vpcEndpointId')
    ELSE json_key NOT IN (
        'accessKeyId', 'accountId', 'arn', 'invokedBy', 'principalId', 'sessionContext', 'type', 'userName',
        'webIdFederationData') END
GROUP BY parent, json_key
