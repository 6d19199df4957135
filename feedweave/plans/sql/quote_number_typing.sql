-- Strict decimal typing of the three quote numbers.
select symbol, run_at,
       case when regexp_full_match(trim(price_usdt), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(price_usdt) as double) end as price_usd,
       case when regexp_full_match(trim(replace(price_irr, ',', '')), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(replace(price_irr, ',', '')) as double) end as price_irr,
       case when regexp_full_match(trim(replace(delta_percentage, '%', '')), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(replace(delta_percentage, '%', '')) as double) end as delta_percentage
from quote_rows
