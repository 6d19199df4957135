-- Correlation of each keyword's daily article count with the day's mean price change.
with ev as (
  select kafka_partition, msg_offset,
         json_extract_string(value, '$.code') as code,
         json_extract_string(value, '$.category') as category,
         json_extract_string(value, '$.text') as text,
         try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
),
kw(keyword, folded) as (values ('دلار', 'دلار'), ('ارز', 'ارز'), ('بیت کوین', 'بيت كوين'), ('ارز دیجیتال', 'ارز ديجيتال'), ('طلا', 'طلا')),
m as (
  select ev.kafka_partition, ev.msg_offset, ev.code, ev.ts, kw.keyword,
         cast(len(regexp_extract_all(ev.text, kw.folded)) as bigint) as n
  from ev cross join kw
),
hist as (select keyword, n, count(*) as c from m where n is not null group by keyword, n),
cum as (
  select keyword, n, sum(c) over (partition by keyword order by n) as upto,
         sum(c) over (partition by keyword) as total
  from hist
),
q as (select keyword, cast(min(n) as bigint) as threshold from cum where upto * 4 >= total group by keyword),
above as (
  select m.keyword, m.kafka_partition, m.msg_offset, m.code, m.ts, m.n
  from m join q on m.keyword = q.keyword where m.n > q.threshold
),
market as (
  select cast(ts as date) as date, avg(delta) as y
  from (
    select try_cast(json_extract_string(value, '$."@timestamp"') as timestamp) as ts, try_cast(json_extract_string(value, '$.delta_percentage') as double) as delta
    from stat_messages where topic = 'crypto_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
  )
  where ts is not null and delta is not null group by 1
),
articles as (select keyword, cast(ts as date) as date, count(*) as x from above where ts is not null group by all),
days as (select kw.keyword, market.date, y, coalesce(x, 0) as x from kw cross join market left join articles using (keyword, date))
select keyword, count(*) as n_days, cast(sum(x) as bigint) as n_articles,
       case when min(x) < max(x) and min(y) < max(y) then corr(x, y) end as correlation
from days group by keyword
