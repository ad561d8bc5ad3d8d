SELECT row_id, stamp AS approved_exec, approved_exec AS stored_approval,
    stamp IS DISTINCT FROM approved_exec AS changed
FROM (SELECT *, if(subresource = 'exec', row_id IN (SELECT row_id FROM covered_rows), NULL) AS stamp FROM event_store)
