-- News events per category and event-time hour.
with n as (
  select json_extract_string(value, '$.category') as category,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
)
select category, date_trunc('hour', ts) as window_start, count(*) as n from n where ts is not null
group by category, date_trunc('hour', ts)
