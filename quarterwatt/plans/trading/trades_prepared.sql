-- Own trade rows with their signs and reporting group.
SELECT trade_id, delivery_start, delivery_end, lower(t.side) AS side,
    if(isnan(volume), NULL, volume) AS volume_mw, if(isnan(price), NULL, price) AS price_eur_mwh,
    CASE lower(t.side) WHEN 'sell' THEN 1 WHEN 'buy' THEN -1 END AS multiplier,
    volume_mw * price_eur_mwh * multiplier AS revenue_eur, volume_mw * multiplier AS signed_volume,
    printf('A%02d', (trade_id % 10 + 10) % 10 + 1) AS asset_id
FROM private_trades t
