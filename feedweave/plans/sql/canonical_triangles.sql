-- Each directed 3-cycle once, starting at its smallest node.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
), s as (select distinct src, dst from e where src <> dst)
select distinct a.src as u, a.dst as v, b.dst as w
from s a join s b on a.dst = b.src join s c on c.src = b.dst and c.dst = a.src
where a.src < a.dst and a.src < b.dst
