-- Every statistics message stored under its feed, value kept as is.
select regexp_extract(topic, '^([^_-]*)', 1) as feed, kafka_partition, msg_offset, published_at, value as document
from stat_messages
