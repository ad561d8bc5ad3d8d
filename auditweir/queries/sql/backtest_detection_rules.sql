WITH execs AS (
    SELECT * FROM event_store WHERE subresource = 'exec' AND event_id IS NOT NULL
), verdicts AS (
    SELECT event_id, verdict FROM exec_reviews SEMI JOIN execs USING (event_id)
    WHERE verdict IN ('harmful', 'benign')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), hits AS (
    SELECT DISTINCT r.rule_id, r.enabled AS live, e.event_id
    FROM execs e JOIN detection_rules r
        ON (r.actions IS NULL OR list_contains(r.actions, e.event_action))
        AND (r.resource_type IS NULL OR e.resource_type = r.resource_type)
        AND (r.outcome IS NULL OR e.outcome = r.outcome)
        AND (r.user_prefix IS NULL OR starts_with(e.user_name, r.user_prefix))
        AND (r.command_text IS NULL OR e.exec_command IS NOT NULL
            AND contains(coalesce(array_to_string(e.exec_command, ' '), ''), r.command_text))
), judged AS (
    SELECT h.rule_id, h.event_id, verdict,
        EXISTS (FROM hits o WHERE o.event_id = h.event_id AND o.rule_id != h.rule_id AND o.live) AS shared
    FROM hits h LEFT JOIN verdicts USING (event_id)
)
SELECT rule_id, rule_name, enabled,
    count(*) FILTER (verdict = 'harmful') AS harmful_hits,
    count(*) FILTER (verdict = 'benign') AS benign_hits,
    count(event_id) FILTER (verdict IS NULL) AS unlabelled_hits,
    count(*) FILTER (verdict = 'harmful' AND NOT shared) AS sole_harmful_hits,
    harmful_hits / nullif(harmful_hits + benign_hits, 0) AS hit_precision,
    harmful_hits / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict = 'harmful') AS harmful_recall
FROM detection_rules LEFT JOIN judged USING (rule_id)
GROUP BY rule_id, rule_name, enabled
