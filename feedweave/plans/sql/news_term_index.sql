-- Term counts per stored news document (title and text, white-space split).
with d as (
  select kafka_partition, msg_offset,
         coalesce(json_extract_string(value, '$.title'), '') || ' ' || coalesce(json_extract_string(value, '$.text'), '') as body
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
),
t as (select kafka_partition, msg_offset, unnest(string_split_regex(body, '\s+')) as term from d)
select term, kafka_partition, msg_offset, count(*) as tf from t where term <> '' group by all
