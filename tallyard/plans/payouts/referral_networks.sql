WITH RECURSIVE links (agency_id, partner, amount) AS (
    SELECT from_agency_id, to_agency_id, amount FROM {referral_agency_flows}
    UNION ALL
    SELECT to_agency_id, from_agency_id, 0 FROM {referral_agency_flows}
), reach (origin, agency_id) AS (
    SELECT agency_id, agency_id FROM links
    UNION
    SELECT origin, partner FROM reach JOIN links USING (agency_id) WHERE origin < partner
), members AS (
    SELECT agency_id, count(DISTINCT partner) FILTER (partner <> agency_id) AS partners,
           sum(amount) AS sent
    FROM links GROUP BY ALL
)
SELECT agency_id, network_id, count(*) OVER network AS network_size, partners,
       sum(sent) OVER network AS network_amount
FROM members
JOIN (SELECT agency_id, min(origin) AS network_id FROM reach GROUP BY ALL) USING (agency_id)
WINDOW network AS (PARTITION BY network_id)
