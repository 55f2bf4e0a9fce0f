SELECT * FROM lookup_events
