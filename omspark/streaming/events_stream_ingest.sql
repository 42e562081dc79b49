SELECT DISTINCT event_id, event_type, created_at FROM events_raw
