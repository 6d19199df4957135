-- Nodes by out-, in- and total degree (nodes with both), highest first, ties by node.
with e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
), o as (select src as node, count(*) as n from e group by src),
i as (select dst as node, count(*) as n from e group by dst),
d as (
  select 'out' as "by", node, n as degree from o
  union all select 'in', node, n from i
  union all select 'total', o.node, o.n + i.n from o join i on o.node = i.node
)
select "by", row_number() over (partition by "by" order by degree desc, node) as rank, node, degree from d
