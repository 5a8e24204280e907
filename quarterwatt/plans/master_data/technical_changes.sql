-- The differences between each snapshot and the one before it.
WITH listed AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_at) AS snapshot_no
    FROM technical_entries
    QUALIFY row_number() OVER (PARTITION BY asset_id, snapshot_at ORDER BY line_no DESC) = 1
), compared AS (
    SELECT coalesce(n.snapshot_no, o.snapshot_no + 1) AS snapshot_no,
        coalesce(n.asset_id, o.asset_id) AS asset_id,
        CASE WHEN o.asset_id IS NULL THEN 'added' WHEN n.asset_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
        o.capacity_kw AS old_capacity_kw, n.capacity_kw AS new_capacity_kw,
        o.asset_status AS old_status, n.asset_status AS new_status,
        o.owner_name AS old_owner, n.owner_name AS new_owner
    FROM listed o
    FULL JOIN listed n ON n.asset_id = o.asset_id AND n.snapshot_no = o.snapshot_no + 1
)
SELECT s.snapshot_at, c.* EXCLUDE (snapshot_no)
FROM compared c
JOIN (SELECT DISTINCT snapshot_no, snapshot_at FROM listed) s USING (snapshot_no)
WHERE snapshot_no > 1 AND (change_kind <> 'changed'
    OR old_capacity_kw IS DISTINCT FROM new_capacity_kw
    OR old_status IS DISTINCT FROM new_status OR old_owner IS DISTINCT FROM new_owner)
