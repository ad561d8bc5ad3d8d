-- The label and split that exec_risk_classifier gives each exec.
SELECT event_id, last(verdict ORDER BY reviewed_at, review_id) AS label,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN max(reviewed_at) < '2026-03-16' THEN 'train' ELSE 'test' END AS split
FROM event_store LEFT JOIN (FROM exec_reviews WHERE verdict IN ('harmful', 'benign')) USING (event_id)
WHERE subresource = 'exec' AND event_id IS NOT NULL GROUP BY event_id
