-- Messages whose previous copy on the same topic is absent or more than 24 hours older.
with m as (
  select *, lag(published_at) over (
    partition by topic, value order by published_at, kafka_partition, msg_offset) as prev
  from feed_messages
)
select topic, kafka_partition, msg_offset, published_at, value
from m where prev is null or published_at - prev > interval 24 hour
