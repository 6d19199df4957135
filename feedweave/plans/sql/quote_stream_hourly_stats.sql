-- Per symbol and event-time hour: count and rial price statistics.
with q as (
  select json_extract_string(value, '$.symbol') as symbol,
         try_cast(json_extract(value, '$.price_irr') as double) as price_irr,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'crypto_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
)
select symbol, date_trunc('hour', ts) as window_start, count(*) as n, min(price_irr) as min_price,
       max(price_irr) as max_price, avg(price_irr) as mean_price
from q where symbol is not null and ts is not null and price_irr is not null
group by symbol, date_trunc('hour', ts)
