SELECT ticker, CASE WHEN sector = 'N/A' THEN NULL ELSE sector END AS sector, market_cap FROM sector_lookup
