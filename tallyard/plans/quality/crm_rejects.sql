SELECT record_seq, object_name, id, reason,
       if(reason = 'duplicate_key', first_seq, NULL) AS kept_seq
FROM {judged_records}
WHERE reason IS NOT NULL
  AND object_name IN ('agency', 'agency_company_identifier', 'commission_account', 'company',
                      'strategist', 'supplier')
