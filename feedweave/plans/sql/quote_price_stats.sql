-- Rial price statistics per symbol between 2022-06-23 00:00 and 23:00 inclusive.
with ev as (
  select json_extract_string(value, '$.symbol') as symbol,
         try_cast(json_extract(value, '$.price_irr') as double) as price_irr,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'crypto_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
)
select symbol, min(price_irr) as min_price, max(price_irr) as max_price, avg(price_irr) as mean_price
from ev
where ts between timestamp '2022-06-23 00:00:00' and timestamp '2022-06-23 23:00:00'
group by symbol
