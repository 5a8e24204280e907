-- Own trade prices in twenty equal bins.
WITH prices AS (
    SELECT price FROM private_trades WHERE isfinite(price)
), scale AS (
    SELECT min(price) AS low, max(price) AS high, if(high > low, 20, 1) AS bins
    FROM prices
    HAVING count(*) > 0
), numbered AS (
    SELECT *, unnest(range(1, bins + 1)) AS n FROM scale
), edges AS (
    SELECT n, n = bins AS is_last, low + (high - low) * (n - 1) / 20 AS lower_price,
        low + (high - low) * n / 20 AS upper_price
    FROM numbered
)
SELECT n::INTEGER AS bin_no, lower_price, upper_price, count(price) AS trades
FROM edges
LEFT JOIN prices ON price >= lower_price - 1e-9 AND (is_last OR price < upper_price - 1e-9)
GROUP BY ALL
