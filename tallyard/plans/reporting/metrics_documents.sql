-- The loads that wrote metrics, with the document as JSON if it is a well-formed object.
SELECT execution_id AS batch_id,
       CASE WHEN json_valid(metrics_json) AND regexp_matches(metrics_json, '^\s*[{]')
            THEN metrics_json END::JSON AS document
FROM load_history
WHERE metrics_json IS NOT NULL
