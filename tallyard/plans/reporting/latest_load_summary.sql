SELECT * FROM {load_key_figures} WHERE batch_id = (SELECT max(batch_id) FROM {metrics_documents})
