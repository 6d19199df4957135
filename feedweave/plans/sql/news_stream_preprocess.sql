-- Analysed, typed news events from comma-separated raw lines of topic news.
with nraw as (
  select topic, kafka_partition, msg_offset, value, string_split(value, ',') as f
  from feed_messages where topic = 'news'
),
n0 as (
  select *, len(f) as n,
         string_split_regex(regexp_replace(translate(f[8], '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g'), '\s+') as tok,
         regexp_replace(translate(f[8], '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g') as s
  from nraw
),
n1 as (select *, case when len(tok) = 7 then 1 else 0 end as off from n0),
n2 as (
  select *,
         coalesce(s <> '' and len(tok) in (6, 7) and regexp_full_match(tok[2 + off], '\d{1,2}')
           and regexp_full_match(tok[4 + off], '\d{4}') and regexp_full_match(tok[6 + off], '\d{1,2}:\d{1,2}'), false) as ok,
         try_cast(tok[4 + off] as integer) as y,
         nullif(list_position(['فروردین', 'اردیبهشت', 'خرداد', 'تیر', 'مرداد', 'شهریور', 'مهر', 'آبان', 'آذر', 'دی', 'بهمن', 'اسفند'], tok[3 + off]), 0) as m,
         try_cast(tok[2 + off] as integer) as d,
         try_cast(regexp_extract(tok[6 + off], '^(\d{1,2}):', 1) as integer) as h,
         try_cast(regexp_extract(tok[6 + off], ':(\d{1,2})$', 1) as integer) as mi
  from n1
),
nq as (
  select *, case when n = 10 and ok and m is not null and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59 then timestamp '1970-01-01 00:00:00' + to_days(cast(365 * (y - 1) + (8 * y + 21) // 33 + case when m <= 7 then 31 * (m - 1) else 30 * (m - 1) + 6 end + d - 492269 as integer)) + to_minutes(cast(h * 60 + mi as bigint)) end as ts,
         case when value is null or value = '' then 'empty value'
              when n <> 10 then 'field count'
              when not (ok and m is not null and coalesce(y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59, false)) then 'unreadable time' end as reason
  from n2
)
select kafka_partition, msg_offset, f[2] as code, array_to_string(list_filter(list_transform(regexp_extract_all(replace(f[3], chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as title, array_to_string(list_filter(list_transform(regexp_extract_all(replace(f[4], chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as text,
       f[5] as category, array_to_string(list_filter(list_transform(regexp_extract_all(replace(f[6], chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as summary, f[7] as writer, ts, string_split(f[9], '-') as tags, f[10] as link
from nq where reason is null
