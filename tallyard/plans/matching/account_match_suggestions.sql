WITH ours AS (
    SELECT *, upper(regexp_replace(account_number, '[^A-Za-z0-9]', '', 'g')) AS reduced
    FROM accounts ANTI JOIN {stage_crm_commission_account} ON account_id = account_id__c
), theirs AS (
    SELECT *, upper(regexp_replace(full_account_number__c, '[^A-Za-z0-9]', '', 'g')) AS reduced
    FROM {stage_crm_commission_account}
)
SELECT account_key, id AS record_id, account_number, full_account_number__c AS crm_account_number,
       levenshtein(ours.reduced, theirs.reduced)::INT AS distance
FROM ours JOIN theirs ON levenshtein(ours.reduced, theirs.reduced) <= 1
WHERE length(ours.reduced) >= 6 AND length(theirs.reduced) >= 6
