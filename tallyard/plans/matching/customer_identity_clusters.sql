WITH RECURSIVE customers AS (
    SELECT account_customer_id AS customer_id, count(*) AS account_rows
    FROM accounts WHERE account_customer_id IS NOT NULL GROUP BY ALL
), reach (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, other.company_id__c
    FROM reach
    JOIN {stage_crm_agency_company_identifier} own ON own.company_id__c = customer_id
    JOIN {stage_crm_agency_company_identifier} other ON other.company__c = own.company__c
)
SELECT customer_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_customers,
       (sum(account_rows) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_accounts
FROM customers
JOIN (SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY ALL) USING (customer_id)
