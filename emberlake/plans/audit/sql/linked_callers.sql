WITH RECURSIVE uses AS (
    SELECT DISTINCT principal_id, source_ip_address
    FROM {{records}}
    WHERE principal_id IS NOT NULL AND source_ip_address IS NOT NULL AND user_identity.invoked_by IS NULL
), links AS (
    SELECT DISTINCT a.principal_id AS one, b.principal_id AS other FROM uses a JOIN uses b USING (source_ip_address)
), reached AS (
    SELECT principal_id, principal_id AS label FROM uses
    UNION
    SELECT other, label FROM reached JOIN links ON one = principal_id WHERE label < other
), members AS (
    SELECT principal_id, min(label) AS group_id FROM reached GROUP BY principal_id
), sizes AS (
    SELECT group_id, count(DISTINCT principal_id) AS caller_count, count(DISTINCT source_ip_address) AS address_count
    FROM members JOIN uses USING (principal_id)
    GROUP BY group_id
)
SELECT principal_id, group_id, caller_count, address_count FROM members JOIN sizes USING (group_id)
