-- Jalali 'Y/M/D H:M[:S]' to Gregorian at the minute.
with t as (
  select symbol, time, run_at, trim(translate(time, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789')) as s from quote_rows
),
p as (
  select symbol, time, run_at,
         regexp_full_match(s, '(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})(:(\d{1,2}))?') as ok,
         try_cast(regexp_extract(s, '^(\d{4})/', 1) as integer) as y,
         try_cast(regexp_extract(s, '^\d{4}/(\d{1,2})/', 1) as integer) as m,
         try_cast(regexp_extract(s, '^\d{4}/\d{1,2}/(\d{1,2}) ', 1) as integer) as d,
         try_cast(regexp_extract(s, ' (\d{1,2}):', 1) as integer) as h,
         try_cast(regexp_extract(s, ' \d{1,2}:(\d{1,2})', 1) as integer) as mi,
         try_cast(nullif(regexp_extract(s, ' \d{1,2}:\d{1,2}:(\d{1,2})$', 1), '') as integer) as sec
  from t
)
select symbol, time, run_at,
       case when ok and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59
                 and (sec is null or sec between 0 and 59)
            then timestamp '1970-01-01 00:00:00' + to_days(cast(365 * (y - 1) + (8 * y + 21) // 33 + case when m <= 7 then 31 * (m - 1) else 30 * (m - 1) + 6 end + d - 492269 as integer)) + to_minutes(cast(h * 60 + mi as bigint)) end as ts
from p
