-- Codes per category and date of first publication.
with t as (
  select snapshot, code, time, category,
         string_split_regex(regexp_replace(translate(time, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g'), '\s+') as tok,
         regexp_replace(translate(time, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g') as s
  from article_rows
),
o as (select *, case when len(tok) = 7 then 1 else 0 end as off from t),
p as (
  select snapshot, code, time, category, s, len(tok) as n,
         tok[2 + off] as dt, tok[3 + off] as mt, tok[4 + off] as yt, tok[6 + off] as ct
  from o
),
q as (
  select snapshot, code, time, category,
         s <> '' and n in (6, 7) and regexp_full_match(dt, '\d{1,2}') and regexp_full_match(yt, '\d{4}')
           and regexp_full_match(ct, '\d{1,2}:\d{1,2}') as ok,
         try_cast(yt as integer) as y,
         nullif(list_position(['فروردین', 'اردیبهشت', 'خرداد', 'تیر', 'مرداد', 'شهریور', 'مهر', 'آبان', 'آذر', 'دی', 'بهمن', 'اسفند'], mt), 0) as m,
         try_cast(dt as integer) as d,
         try_cast(regexp_extract(ct, '^(\d{1,2}):', 1) as integer) as h,
         try_cast(regexp_extract(ct, ':(\d{1,2})$', 1) as integer) as mi
  from p
)
, nt as (select snapshot, code, time, category,
       case when coalesce(ok, false) and m is not null and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59
            then timestamp '1970-01-01 00:00:00' + to_days(cast(365 * (y - 1) + (8 * y + 21) // 33 + case when m <= 7 then 31 * (m - 1) else 30 * (m - 1) + 6 end + d - 492269 as integer)) + to_minutes(cast(h * 60 + mi as bigint)) end as ts
from q),
firsts as (select code, min(ts) as ts from nt where ts is not null group by code),
cat as (
  select f.code, f.ts, min(n.category) as category
  from firsts f join nt n on n.code = f.code and n.ts = f.ts group by f.code, f.ts
)
select category, cast(ts as date) as day, count(*) as n from cat group by category, cast(ts as date)
