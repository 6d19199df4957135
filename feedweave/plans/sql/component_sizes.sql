-- Two largest components, ties by label.
with recursive e as (
  select src, dst from web_links
  where src is not null and dst is not null and src not like '#%' and dst not like '#%'
),
u as (select src as a, dst as b from e union select dst, src from e),
v as (select src as node from e union select dst from e),
reach(node, root) as (
  select node, node from v
  union select u.b, reach.root from reach join u on u.a = reach.node
),
cc as (select node, min(root) as component from reach group by node),
sizes as (select component, count(*) as size from cc group by component)
select cast(row_number() over (order by size desc, component) as integer) as rank, component, size
from sizes order by size desc, component limit 2
