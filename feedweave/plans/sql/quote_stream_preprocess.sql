-- Typed quote events from tab-separated raw lines of topic crypto.
with raw as (
  select topic, kafka_partition, msg_offset, value, string_split(value, chr(9)) as f
  from feed_messages where topic = 'crypto'
),
q0 as (
  select *, len(f) as n, trim(translate(f[8], '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789')) as s,
         case when regexp_full_match(trim(f[5]), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(f[5]) as double) end as price_usd,
         case when regexp_full_match(trim(replace(f[6], ',', '')), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(replace(f[6], ',', '')) as double) end as price_irr,
         case when regexp_full_match(trim(replace(f[7], '%', '')), '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?') then try_cast(trim(replace(f[7], '%', '')) as double) end as delta_percentage
  from raw
),
q1 as (
  select *,
         coalesce(regexp_full_match(s, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})(:(\d{1,2}))?'), false) as ok,
         try_cast(regexp_extract(s, '^(\d{4})/', 1) as integer) as y,
         try_cast(regexp_extract(s, '^\d{4}/(\d{1,2})/', 1) as integer) as m,
         try_cast(regexp_extract(s, '^\d{4}/\d{1,2}/(\d{1,2}) ', 1) as integer) as d,
         try_cast(regexp_extract(s, ' (\d{1,2}):', 1) as integer) as h,
         try_cast(regexp_extract(s, ' \d{1,2}:(\d{1,2})', 1) as integer) as mi,
         try_cast(nullif(regexp_extract(s, ' \d{1,2}:\d{1,2}:(\d{1,2})$', 1), '') as integer) as sec
  from q0
),
q as (
  select *, case when n = 8 and ok and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59 and (sec is null or sec between 0 and 59) then timestamp '1970-01-01 00:00:00' + to_days(cast(365 * (y - 1) + (8 * y + 21) // 33 + case when m <= 7 then 31 * (m - 1) else 30 * (m - 1) + 6 end + d - 492269 as integer)) + to_minutes(cast(h * 60 + mi as bigint)) end as ts,
         case when value is null or value = '' then 'empty value'
              when n <> 8 then 'field count'
              when not (ok and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59 and (sec is null or sec between 0 and 59)) then 'unreadable time'
              when price_usd is null or price_irr is null or delta_percentage is null then 'untyped number' end as reason
  from q1
)
select kafka_partition, msg_offset, f[2] as title_fa, f[3] as title_en, f[4] as symbol, price_usd, price_irr,
       delta_percentage, ts
from q where reason is null
