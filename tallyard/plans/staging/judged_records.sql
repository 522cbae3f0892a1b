-- The live and the unreadable CRM records, each with the reason why it isn't staged, if any.
WITH widths (object_name, member, width) AS (
    VALUES ('agency', 'Name', 255), ('agency', 'Agency_ID__c', 50),
           ('agency', 'RPM_Agency_Name__c', 255),
           ('agency_company_identifier', 'Company__c', 18),
           ('agency_company_identifier', 'Agency__c', 18),
           ('agency_company_identifier', 'Agency_ID__c', 50),
           ('agency_company_identifier', 'Company_ID__c', 50),
           ('commission_account', 'Name', 255), ('commission_account', 'Account_ID__c', 50),
           ('commission_account', 'Supplier__c', 18),
           ('commission_account', 'Primary_Agency__c', 18),
           ('commission_account', 'Primary_Company__c', 18),
           ('commission_account', 'Full_Account_Number__c', 100),
           ('company', 'Company_ID__c', 50),
           ('strategist', 'Sales_Rep_ID__c', 50), ('strategist', 'Agency_Id__c', 18),
           ('supplier', 'Supplier_ID__c', 50),
           ('account', 'Name', 255), ('account', 'ParentId', 18), ('account', 'Division__c', 100)
), overlong AS (
    SELECT record_seq FROM {parsed_records} JOIN widths USING (object_name)
    WHERE length(record ->> member) > width OR length(id) > 18
), checked AS (
    SELECT *, CASE WHEN record IS NULL THEN 'unreadable'
                   WHEN id IS NULL THEN 'null_key'
                   WHEN record_seq IN (FROM overlong) THEN 'too_long' END AS fault
    FROM {parsed_records}
    WHERE record IS NULL OR NOT is_deleted
), firsts AS (
    SELECT *, min(record_seq) FILTER (fault IS NULL) OVER (PARTITION BY object_name, id)
               AS first_seq
    FROM checked
)
SELECT *, coalesce(fault, CASE WHEN record_seq > first_seq THEN 'duplicate_key' END) AS reason
FROM firsts
