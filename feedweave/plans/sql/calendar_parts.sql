-- Calendar parts of every news event with a readable time.
with ev as (
  select kafka_partition, msg_offset,
         json_extract_string(value, '$.code') as code,
         json_extract_string(value, '$.category') as category,
         json_extract_string(value, '$.text') as text,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
)
select kafka_partition, msg_offset, ts, strftime(ts, '%a') as week_day,
       cast(year(ts) as integer) as year, cast(dayofyear(ts) as integer) as day_of_year,
       cast(day(ts) as integer) as month_day, cast(weekofyear(ts) as integer) as week
from ev
where ts is not null
