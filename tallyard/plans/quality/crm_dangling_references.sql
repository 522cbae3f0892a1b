WITH members (object_name, member, target_object) AS (
    VALUES ('agency_company_identifier', 'Company__c', 'company'),
           ('agency_company_identifier', 'Agency__c', 'agency'),
           ('commission_account', 'Supplier__c', 'supplier'),
           ('commission_account', 'Primary_Agency__c', 'agency'),
           ('commission_account', 'Primary_Company__c', 'company'),
           ('strategist', 'Agency_Id__c', 'agency')
), staged AS (
    FROM {judged_records} WHERE reason IS NULL
), links AS (
    SELECT object_name, id, lower(member) AS field, target_object, record ->> member AS target_id
    FROM staged JOIN members USING (object_name)
)
SELECT *,
       if(EXISTS (FROM {parsed_records} r
                  WHERE r.object_name = target_object AND r.id = target_id AND r.is_deleted),
          'deleted', 'missing') AS cause
FROM links
WHERE target_id IS NOT NULL
  AND NOT EXISTS (FROM staged s WHERE s.object_name = target_object AND s.id = target_id)
