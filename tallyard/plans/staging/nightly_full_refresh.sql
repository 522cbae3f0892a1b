WITH crm_queries (object_name) AS (
    VALUES ('agency'), ('agency_company_identifier'), ('commission_account'), ('company'),
           ('strategist'), ('supplier')
), counts (source, prefix, query_name, rows_queried, rows_inserted) AS (
    SELECT 'redshift', 'stg_', query_name, extracted, staged FROM {extract_row_conservation}
    UNION ALL
    SELECT 'salesforce', 'stg_sf_', object_name,
           count(record), count(record) FILTER (reason IS NULL)
    FROM crm_queries LEFT JOIN {judged_records} USING (object_name)
    GROUP BY object_name
)
SELECT '20250707050000' AS batch_id, source, query_name, prefix || query_name AS target_table,
       rows_queried, rows_inserted, rows_queried - rows_inserted AS rows_rejected,
       if(rows_queried > 0, 100 * rows_inserted / rows_queried, 0) AS success_rate
FROM counts
