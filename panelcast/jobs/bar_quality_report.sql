WITH d AS (
    SELECT DISTINCT ticker, asset_type, date, open, high, low, close, volume, published_at FROM daily_bars
),
raw AS (SELECT asset_type, ticker, count(*) AS rows FROM daily_bars GROUP BY ALL),
agg AS (
    SELECT asset_type, ticker, count(*) AS distinct_rows, count(DISTINCT date) AS dates,
           count(DISTINCT (date, published_at)) AS versions,
           sum((open IS NULL OR isnan(open))::INT + (high IS NULL OR isnan(high))::INT
               + (low IS NULL OR isnan(low))::INT + (close IS NULL OR isnan(close))::INT
               + (volume IS NULL OR isnan(volume))::INT) AS null_fields,
           count(*) FILTER (WHERE (open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high))
                             AND (low IS NULL OR isnan(low)) AND (close IS NULL OR isnan(close))
                             AND (volume IS NULL OR isnan(volume))) AS empty_rows,
           count(*) FILTER (WHERE coalesce(open <= 0, false) OR coalesce(high <= 0, false)
                             OR coalesce(low <= 0, false) OR coalesce(close <= 0, false)) AS nonpositive,
           min(date) AS first_date, max(date) AS last_date
    FROM d GROUP BY ALL
)
SELECT asset_type, ticker, rows, rows - distinct_rows AS repeats, dates, versions - dates AS superseded,
       null_fields, empty_rows, nonpositive, first_date, last_date
FROM raw JOIN agg USING (asset_type, ticker)
