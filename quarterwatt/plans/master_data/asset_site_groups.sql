-- Sites by brute force: all pairs within 500 metres, closed under chaining.
WITH RECURSIVE placed AS (
    SELECT asset_id, radians(latitude) AS north, radians(longitude) AS east
    FROM technical_latest
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), neighbours AS (
    SELECT a.asset_id, b.asset_id AS neighbour
    FROM placed a
    JOIN placed b ON 2 * 6371000 * asin(least(1, sqrt(pow(sin((a.north - b.north) / 2), 2)
        + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) <= 500
), reached (asset_id, member) AS (
    SELECT asset_id, asset_id FROM technical_latest
    UNION
    SELECT r.asset_id, n.neighbour FROM reached r JOIN neighbours n ON n.asset_id = r.member
)
SELECT r.asset_id, min(member) AS site_id, count(*) AS site_assets,
    sum(coalesce(capacity_kw, 0)) AS site_capacity_kw
FROM reached r
JOIN technical_latest t ON t.asset_id = r.member
GROUP BY r.asset_id
