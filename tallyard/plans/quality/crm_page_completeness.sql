SELECT *, has_last_page AND missing_pages = 0 AND distinct_records = announced AS complete
FROM (
    SELECT object_name, cursor_id,
           max(total_size) AS announced,
           count(*) AS landed,
           count(DISTINCT (page_no, page_pos)) AS distinct_records,
           count(DISTINCT page_no) FILTER (copies > 1) AS repeated_pages,
           max(page_no) - count(DISTINCT page_no) AS missing_pages,
           bool_or(is_last_page) AS has_last_page
    FROM (
        SELECT *, count(*) OVER (PARTITION BY object_name, cursor_id, page_no, page_pos) AS copies
        FROM crm_records
    )
    GROUP BY ALL
)
