-- One row per data element of each readable poll.
with polls as (
  select poll_id, polled_at, payload from quote_polls
  where http_status = 200 and json_valid(payload) and json_type(payload) = 'OBJECT'
    and json_type(payload, '$.data') = 'ARRAY'
),
el as (
  select poll_id, polled_at, unnest(range(cast(json_array_length(payload, '$.data') as bigint))) as pos, payload
  from polls
)
select poll_id, polled_at, cast(pos as integer) as pos,
       json_extract_string(payload, '$.data[' || pos || '].title_fa') as title_fa,
       json_extract_string(payload, '$.data[' || pos || '].title_en') as title_en,
       json_extract_string(payload, '$.data[' || pos || '].symbol') as symbol,
       json_extract_string(payload, '$.data[' || pos || '].p') as p,
       json_extract_string(payload, '$.data[' || pos || '].p_irr') as p_irr,
       json_extract_string(payload, '$.data[' || pos || '].dp') as dp,
       json_extract_string(payload, '$.data[' || pos || '].datetime') as datetime
from el
