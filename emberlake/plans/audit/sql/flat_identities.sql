WITH levels AS (
    SELECT event_id, record -> 'userIdentity' AS who,
           record -> '$.userIdentity.sessionContext.attributes' AS attributes,
           record -> '$.userIdentity.sessionContext.sessionIssuer' AS issuer
    FROM {{delivered_records}}
)
SELECT event_id, who ->> 'type' AS identity_type, who ->> 'principalId' AS principal_id, who ->> 'arn' AS arn,
       who ->> 'accountId' AS account_id, who ->> 'accessKeyId' AS access_key_id,
       who ->> 'userName' AS user_name, who ->> 'invokedBy' AS invoked_by,
       attributes ->> 'creationDate' AS creation_date, attributes ->> 'mfaAuthenticated' AS mfa_authenticated,
       issuer ->> 'type' AS issuer_type, issuer ->> 'principalId' AS issuer_principal_id,
       issuer ->> 'arn' AS issuer_arn, issuer ->> 'accountId' AS issuer_account_id,
       issuer ->> 'userName' AS issuer_user_name,
       who ->> '$.webIdFederationData.federatedProvider' AS federated_provider
FROM levels
