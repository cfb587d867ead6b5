"""Reference SQL of the energy jobs."""

ENERGY_COST_BY_ZONE = r"""
WITH records AS (
  SELECT unnest(grid_record), TRY_CAST(grid_record.total_load_mw AS DOUBLE) AS mw,
    TRY_CAST(grid_record.price_eur_mwh AS DOUBLE) AS price, TRY_CAST(grid_record.consumption_gwh AS DOUBLE) AS gwh
  FROM landed_records WHERE grid_record IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY grid_record.dataset, grid_record.bidding_zone, grid_record.date,
    grid_record.date_offset, grid_record.category ORDER BY grid_record.fetched_at DESC) = 1),
loads AS (
  SELECT bidding_zone, CAST(left(date, 10) AS DATE) AS day, CAST(date || date_offset AS TIMESTAMPTZ) AS t, mw
  FROM records WHERE dataset = 'total_load' AND mw IS NOT NULL),
prices AS (
  SELECT bidding_zone, CAST(date || date_offset AS TIMESTAMPTZ) AS t, price
  FROM records WHERE dataset = 'daily_prices' AND category = 'hourly' AND price IS NOT NULL),
years AS (
  SELECT bidding_zone, y AS year, sum(gwh) * 1000 / any_value(24 * (make_date(y + 1, 1, 1) - make_date(y, 1, 1))) AS mean_mw
  FROM (SELECT *, CAST(left(date, 4) AS INT) AS y FROM records WHERE dataset = 'yearly_consumption') GROUP BY bidding_zone, y)
SELECT l.bidding_zone, l.day, sum(mw / 4) AS energy_mwh,
  coalesce(sum(mw / 4) FILTER (price IS NOT NULL), 0) AS priced_mwh, coalesce(sum(mw / 4 * price), 0) AS cost_eur,
  sum(mw / 4 * price) / nullif(sum(mw / 4) FILTER (price IS NOT NULL), 0) AS average_price,
  avg(mw) / nullif(any_value(mean_mw), 0) AS load_vs_last_year
FROM loads l LEFT JOIN prices p ON p.bidding_zone = l.bidding_zone AND l.t >= p.t AND l.t < p.t + INTERVAL 1 HOUR
LEFT JOIN years y ON y.bidding_zone = l.bidding_zone AND y.year = year(l.day) - 1
GROUP BY ALL
"""
