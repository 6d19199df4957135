-- Weekly count of distinct article versions above each keyword's first quartile.
with t as (
  select code, text, time,
         string_split_regex(regexp_replace(translate(time, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g'), '\s+') as tok,
         regexp_replace(translate(time, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789'), '^\s+|\s+$', '', 'g') as s
  from (select distinct code, title, text, category, summary, writer, time, tags, link from article_rows)
),
o as (select *, case when len(tok) = 7 then 1 else 0 end as off from t),
p as (
  select code, text, time, s, len(tok) as n,
         tok[2 + off] as dt, tok[3 + off] as mt, tok[4 + off] as yt, tok[6 + off] as ct
  from o
),
q as (
  select code, text, time,
         s <> '' and n in (6, 7) and regexp_full_match(dt, '\d{1,2}') and regexp_full_match(yt, '\d{4}')
           and regexp_full_match(ct, '\d{1,2}:\d{1,2}') as ok,
         try_cast(yt as integer) as y,
         nullif(list_position(['فروردین', 'اردیبهشت', 'خرداد', 'تیر', 'مرداد', 'شهریور', 'مهر', 'آبان', 'آذر', 'دی', 'بهمن', 'اسفند'], mt), 0) as m,
         try_cast(dt as integer) as d,
         try_cast(regexp_extract(ct, '^(\d{1,2}):', 1) as integer) as h,
         try_cast(regexp_extract(ct, ':(\d{1,2})$', 1) as integer) as mi
  from p
),
arts as (select code, text, time,
       case when coalesce(ok, false) and m is not null and y is not null and m between 1 and 12 and d >= 1 and d <= case when m <= 6 then 31 when m <= 11 then 30 when (25 * y + 11) % 33 < 8 then 30 else 29 end and h between 0 and 23 and mi between 0 and 59
            then timestamp '1970-01-01 00:00:00' + to_days(cast(365 * (y - 1) + (8 * y + 21) // 33 + case when m <= 7 then 31 * (m - 1) else 30 * (m - 1) + 6 end + d - 492269 as integer)) + to_minutes(cast(h * 60 + mi as bigint)) end as ts
from q),
normed as (select code, ts, array_to_string(list_filter(list_transform(regexp_extract_all(replace(text, chr(8204), ' '), '[\pL\pM\p{Nd}]+'), lambda w: translate(lower(w), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩آأإىةیےکۀہـًٌٍَُِّْٔ', '01234567890123456789ااايهييكهه')), lambda w: w <> '' and not list_contains(['و', 'در', 'به', 'از', 'كه', 'اين', 'را', 'با', 'است', 'براي', 'ان', 'يك', 'تا', 'بر', 'هم'], w)), ' ') as text from arts),
kw(keyword, folded) as (values ('دلار', 'دلار'), ('ارز', 'ارز'), ('بیت کوین', 'بيت كوين'), ('ارز دیجیتال', 'ارز ديجيتال'), ('طلا', 'طلا')),
m as (select normed.code, normed.ts, kw.keyword, cast(len(regexp_extract_all(normed.text, kw.folded)) as bigint) as n from normed cross join kw),
hist as (select keyword, n, count(*) as c from m where n is not null group by keyword, n),
cum as (select keyword, n, sum(c) over (partition by keyword order by n) as upto, sum(c) over (partition by keyword) as total from hist),
qt as (select keyword, min(n) as threshold from cum where upto * 4 >= total group by keyword)
select m.keyword, cast(weekofyear(m.ts) as integer) as week, count(*) as n_articles
from m join qt on m.keyword = qt.keyword
where m.n > qt.threshold and m.ts is not null
group by m.keyword, weekofyear(m.ts)
