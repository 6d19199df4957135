-- Ten best news documents for the query 'قیمت دلار' by summed TF-IDF.
with d as (
  select kafka_partition, msg_offset, json_extract_string(value, '$.code') as code,
         coalesce(json_extract_string(value, '$.title'), '') || ' ' || coalesce(json_extract_string(value, '$.text'), '') as body
  from stat_messages
  where topic = 'news_statistics' and json_valid(value) and json_type(value) = 'OBJECT'
),
t as (select kafka_partition, msg_offset, unnest(string_split_regex(body, '\s+')) as term from d),
idx as (select term, kafka_partition, msg_offset, count(*) as tf from t where term <> '' group by all),
q(term) as (values ('قيمت'), ('دلار')),
hits as (select idx.* from idx join q using (term)),
df as (select term, count(*) as df from hits group by term),
n as (select count(*) as n from d),
s as (
  select kafka_partition, msg_offset, sum(tf * ln((n.n + 1.0) / (df.df + 1.0))) as score
  from hits join df using (term), n group by kafka_partition, msg_offset
),
r as (select cast(row_number() over (order by score desc, kafka_partition, msg_offset) as integer) as rank, * from s)
select r.rank, r.kafka_partition, r.msg_offset, d.code, r.score
from r join d using (kafka_partition, msg_offset) where r.rank <= 10
