-- The true answers that approx_already_stored estimates.
SELECT row_id, count(*) AS copies, row_id IN (SELECT row_id FROM event_store) AS stored
FROM ecs_documents
GROUP BY row_id
