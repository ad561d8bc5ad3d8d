-- Each stored row with each distinct cluster:group key that would cover it.
SELECT DISTINCT row_id, cluster_name || ':' || unnest(user_roles) AS msg_key FROM event_store
