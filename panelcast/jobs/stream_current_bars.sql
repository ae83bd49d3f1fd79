SELECT ticker, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, published_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC) = 1
