WITH RECURSIVE steps AS (
    SELECT DISTINCT item_code || color_code AS item_color, left(document_warehouse, 4) AS sender,
           left(recipient_warehouse, 4) AS recipient
    FROM {stock_movements}
    WHERE kind = 'transfer' AND qty > 0 AND item_color IS NOT NULL
      AND trim(document_warehouse, ' ') <> '' AND trim(recipient_warehouse, ' ') <> ''
), reached (item_color, store_code, hops, origin_store) USING KEY (item_color, store_code) AS (
    SELECT DISTINCT item_code || color_code, left(location_code, 4), 0, left(location_code, 4)
    FROM {goods_receipts}
    WHERE qty > 0 AND item_code || color_code IS NOT NULL AND trim(location_code, ' ') <> ''
    UNION ALL
    SELECT s.item_color, s.recipient, min(f.hops) + 1, min(f.origin_store)
    FROM reached f
    JOIN steps s ON s.item_color = f.item_color AND s.sender = f.store_code
    ANTI JOIN recurring.reached seen
        ON seen.item_color = s.item_color AND seen.store_code = s.recipient
    GROUP BY s.item_color, s.recipient
)
SELECT item_color, store_code, hops, origin_store
FROM (SELECT item_color, sender AS store_code FROM steps
      UNION SELECT item_color, recipient FROM steps)
FULL JOIN reached USING (item_color, store_code)
