WITH kinds AS (
    SELECT *, CASE
        WHEN regexp_matches(field, '(?i)amount|commission|billed|payment|profit|deduction|override')
        THEN 'money'
        WHEN regexp_matches(field, '(?i)date|time|created|modified|opened|closed') THEN 'date'
        WHEN regexp_matches(field, '(?i)rate|split') THEN 'rate'
        ELSE 'other' END AS kind
    FROM {record_members}
    WHERE type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
), routed AS (
    SELECT *, TRY_CAST(text AS DOUBLE) AS number,
           if(type = 'VARCHAR', kind IN ('money', 'rate') AND NOT @is_invalid(text), kind <> 'date')
               AS is_numeric
    FROM kinds
)
SELECT record_seq, field, kind,
       CASE WHEN NOT is_numeric THEN NULL
            WHEN regexp_matches(field, '(?i)rate|split') THEN (@rate(number))::DECIMAL(19,4)
            ELSE (@money(number))::DECIMAL(19,4) END AS number_value,
       CASE WHEN is_numeric THEN NULL
            WHEN kind = 'date' AND contains(text, 'T') THEN (@wall_clock(text))::VARCHAR
            ELSE text END AS text_value
FROM routed
