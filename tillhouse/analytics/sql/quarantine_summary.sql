-- Quarantined records and their review state per entity.
SELECT e.entity, count(rejection_id) AS total_quarantined, count(*) FILTER (NOT reviewed) AS pending_review,
    count(*) FILTER (resolution = 'fixed') AS fixed, count(*) FILTER (resolution = 'discarded') AS discarded,
    min(rejected_at) AS earliest, max(rejected_at) AS latest
FROM (VALUES ('customers'), ('products'), ('sales')) e (entity)
LEFT JOIN rejected_rows r ON r.entity = e.entity AND r.stage = 'quarantine'
GROUP BY e.entity
