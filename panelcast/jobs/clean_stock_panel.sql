-- uses: panel_base
SELECT date, ticker, metric, value FROM clean
