-- News events per category between 2022-06-23 00:00 and 23:00 inclusive.
with ev as (
  select kafka_partition, msg_offset,
         json_extract_string(value, '$.code') as code,
         json_extract_string(value, '$.category') as category,
         json_extract_string(value, '$.text') as text,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
)
select category, count(*) as n
from ev
where ts between timestamp '2022-06-23 00:00:00' and timestamp '2022-06-23 23:00:00'
group by category
order by n desc, category asc nulls last
