-- Mean events per calendar date for each day of the month, truncated.
with ev as (
  select kafka_partition, msg_offset,
         json_extract_string(value, '$.code') as code,
         json_extract_string(value, '$.category') as category,
         json_extract_string(value, '$.text') as text,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
),
per_date as (select cast(ts as date) as d, count(*) as n from ev where ts is not null group by 1)
select cast(day(d) as integer) as month_day, cast(sum(n) // count(*) as bigint) as avg
from per_date group by 1 order by avg desc, month_day
