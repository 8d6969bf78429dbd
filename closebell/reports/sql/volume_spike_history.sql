-- Every day's ten highest multiples of a positive mean volume.
SELECT trade_date,
       row_number() OVER (
           PARTITION BY trade_date ORDER BY volume_spike_multiplier DESC, ticker
       )::INTEGER AS spike_rank,
       ticker, current_volume, avg_volume_30d, volume_spike_multiplier
FROM $volume_multiples
WHERE total > 0 AND is_above_mean
QUALIFY spike_rank <= 10
