"""Item views and plans that match warehouse ids to CRM records."""
