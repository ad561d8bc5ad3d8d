SELECT * FROM audit_events WHERE hop = 'raw_topic'
