-- Raw news and crypto messages with their route.
select topic as route, kafka_partition, msg_offset, published_at, value
from feed_messages where topic in ('news', 'crypto')
