-- Each article as its latest snapshot has it, and how many versions there were.
with latest as (
  select *, row_number() over (partition by code order by snapshot desc, text desc nulls last, title desc nulls last,
    category desc nulls last, summary desc nulls last, writer desc nulls last, time desc nulls last,
    tags desc nulls last, link desc nulls last) as place,
    min(snapshot) over (partition by code) as first_snapshot
  from article_rows
), versions as (
  select code, count(*) as n_versions
  from (select distinct code, title, text, category, summary, writer, time, tags, link from article_rows) group by code
)
select l.code, title, text, category, summary, writer, time, tags, link, first_snapshot, snapshot as last_snapshot, n_versions
from latest l join versions v on l.code is not distinct from v.code where place = 1
