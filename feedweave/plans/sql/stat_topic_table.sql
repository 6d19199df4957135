-- Both statistics topics typed by field name; non-object messages dropped.
with m as (
  select topic, kafka_partition, msg_offset, value from stat_messages
  where topic in ('news_statistics', 'crypto_statistics') and json_valid(value) and json_type(value) = 'OBJECT'
),
t as (select *, topic = 'news_statistics' as is_news from m)
select case when is_news then 'news' else 'crypto' end as feed, kafka_partition, msg_offset,
       try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts,
       case when is_news then json_extract_string(value, '$.code') end as code,
       case when is_news then json_extract_string(value, '$.title') end as title,
       case when is_news then json_extract_string(value, '$.text') end as text,
       case when is_news then json_extract_string(value, '$.category') end as category,
       case when is_news then json_extract_string(value, '$.summary') end as summary,
       case when is_news then json_extract_string(value, '$.writer') end as writer,
       case when is_news and json_type(value, '$.tags') = 'ARRAY' then json_extract_string(value, '$.tags[*]') end as tags,
       case when is_news then json_extract_string(value, '$.link') end as link,
       case when not is_news then json_extract_string(value, '$.title_fa') end as title_fa,
       case when not is_news then json_extract_string(value, '$.title_en') end as title_en,
       case when not is_news then json_extract_string(value, '$.symbol') end as symbol,
       case when not is_news then try_cast(json_extract(value, '$.price_usd') as double) end as price_usd,
       case when not is_news then try_cast(json_extract(value, '$.price_irr') as double) end as price_irr,
       case when not is_news then try_cast(json_extract(value, '$.delta_percentage') as double) end as delta_percentage
from t
